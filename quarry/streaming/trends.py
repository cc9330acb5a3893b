"""Words that suddenly surge: far more frequent on a day than in the week before.

Spark keeps the last days' counts of all words as state, in groups of words, since a call
for every single word would cost more than its counting.  A word that has not occurred for
a week leaves the state; a timer sees to it where no other word of the group occurs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions.parsing import utc_date
from quarry.functions.text import post_text, tokens
from quarry.operators.keyed import merge_batch, read_merged

WEEK = 7
LEAST = 5
#: Counted once for each post, to tell which days had any; no token is empty.
ANY = ""
#: Rows may come this much out of order.
LATE = "1 day"
#: Groups of words; each has a state and a timer of its own.
GROUPS = 1024
DAY_MS = 86_400_000
EPOCH = dt.date(1970, 1, 1).toordinal()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the words of posts(day, words) by day, so that a common word costs one row for thousands of posts."""
    for batch in batches:
        words = batch.column("words")
        day = batch.column("day").take(pc.list_parent_indices(words))
        counts = pa.table({"word": words.flatten(), "day": day}).group_by(["word", "day"], use_threads=False).aggregate([([], "count_all")])
        yield from counts.rename_columns(["word", "day", "n"]).to_batches(max_chunksize=65_536)


def _follow(key: tuple[int], counts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds new counts to the last days of a group's words and returns the days that changed."""
    words: dict[str, dict[int, int]] = {}
    for word, day, n in zip(*state.get) if state.exists else ():
        words.setdefault(word, {})[day] = n
    changed = set()
    for batch in () if state.hasTimedOut else counts:
        for word, day, n in zip(*(batch[c].tolist() for c in ("word", "day", "n"))):
            days, number = words.setdefault(word, {}), day + EPOCH
            days[number] = days.get(number, 0) + n
            changed.add((number, word))
    found = [(dt.date.fromordinal(d), w, words[w][d], sum(words[w].get(d - back, 0) for back in range(1, WEEK + 1)))
             for d, w in sorted(changed)]
    now = state.getCurrentWatermarkMs()
    today = now // DAY_MS + EPOCH
    words = {w: days for w, days in words.items() if max(days) > today - WEEK - 1}
    left = [(w, d, n) for w, days in words.items() for d, n in days.items() if d >= max(days) - WEEK - 1]
    if left:
        state.update(tuple(map(list, zip(*left))))
        idle_from = min(max(days) for days in words.values()) + WEEK + 1 - EPOCH
        state.setTimeoutTimestamp(max(idle_from * DAY_MS, now + 1))
    elif state.exists:
        state.remove()
    if found:
        yield pd.DataFrame(found, columns=["day", "word", "n", "n_before"])


def start_trending_words(posts: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the daily counts of words and of their week before in `table`, from posts in order of ingested_at."""
    day = F.unix_date(utc_date(F.col("ingested_at")))
    words = posts.select(day.alias("day"), F.array_append(tokens(post_text()), ANY).alias("words")).where("day IS NOT NULL")
    counted = (words.mapInArrow(_count, "word string, day int, n bigint")
               .withColumn("group", F.pmod(F.xxhash64("word"), F.lit(GROUPS)))
               .withColumn("time", F.timestamp_seconds(F.col("day").cast("bigint") * 86_400)).withWatermark("time", LATE))
    followed = counted.groupBy("group").applyInPandasWithState(
        _follow, "day date, word string, n bigint, n_before bigint", "words array<string>, days array<bigint>, counts array<bigint>", "update",
        GroupStateTimeout.EventTimeTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        surging = F.when(F.col("word") != ANY, (F.col("n") >= LEAST) & (WEEK * F.col("n") > 3 * F.col("n_before"))).otherwise(True)
        merge_batch(batch.where(surging), table, ["day", "word"], "n", batch_id)

    return (followed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(sink).start())


def read_trending_words(spark: SparkSession, table: str) -> DataFrame:
    """(day, word, n, n_before): surging words of every day that has a whole week before it.

    A word once surging on a day stays so, as its count can only grow.
    """
    rows = read_merged(spark, table, ["day", "word", "n", "n_before"])
    first = rows.where(F.col("word") == ANY).agg(F.min("day")).first()[0]
    return rows.where((F.col("word") != ANY) & (F.col("day") >= F.date_add(F.lit(first).cast("date"), WEEK)))
