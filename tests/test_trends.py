"""Surging words over a stream with restarts, against counting day by day."""

import datetime as dt
import random
from collections import Counter

import pyarrow as pa

from quarry.sources.posts import POSTS_SCHEMA
from quarry.streaming.jobs import read_posts_stream
from quarry.streaming.trends import _count, read_trending_words, start_trending_words

def find_words(value):
    """The words in a stored state, whatever Spark wraps it in."""
    fields = value.asDict()
    return fields["words"] if "words" in fields else [w for v in fields.values() if hasattr(v, "asDict") for w in find_words(v)]


START = dt.datetime(2024, 5, 1, 0, 0, tzinfo=dt.timezone.utc)


def test_surges_equal_those_of_a_batch_count_and_idle_words_leave(spark, tmp_path):
    rng = random.Random(4)
    counts, rows = Counter(), []
    # Made-up posts: 'steady' every day, 'burst' from time to time, 'early' only at the start; day 12 has none.
    for day in [d for d in range(30) if d != 12]:
        for n in range(4):
            text = ["steady"] * 3 + ["burst"] * rng.choice([0, 0, 0, 1, 9]) + ["early"] * (6 if day < 3 else 0)
            counts.update((day, w) for w in text)
            at = START + dt.timedelta(days=day, hours=6 * n)
            rows.append((len(rows), "c", "u", at, at, " ".join(text), None, None))
    source, table, checkpoint = (str(tmp_path / n) for n in ("posts", "trends", "checkpoint"))
    for part in (rows[:30], rows[30:31], rows[31:70], rows[70:]):  # parts end within a day
        spark.createDataFrame(part, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start_trending_words(read_posts_stream(spark, source), table, checkpoint).awaitTermination()
    want = []
    for (day, word), n in counts.items():
        before = sum(counts[day - back, word] for back in range(1, 8))
        if day >= 7 and n >= 5 and 7 * n > 3 * before:
            want.append(((START + dt.timedelta(days=day)).date(), word, n, before))
    assert want and sorted(map(tuple, read_trending_words(spark, table).collect())) == sorted(want)
    kept = spark.read.format("statestore").load(checkpoint).select("value").collect()
    assert {w for r in kept for w in find_words(r.value)} == {"", "burst", "steady"}


def test_a_word_costs_one_row_for_each_day_of_a_batch():
    posts = pa.RecordBatch.from_pydict({"day": [7, 8, 7, 9], "words": [["often", "often", ""], ["often", ""], ["rare", "often", ""], [""]]})
    got = [tuple(r.values()) for batch in _count([posts]) for r in batch.to_pylist()]
    assert sorted(got) == [("", 7, 2), ("", 8, 1), ("", 9, 1), ("often", 7, 3), ("often", 8, 1), ("rare", 7, 1)]
