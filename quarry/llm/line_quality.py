"""Quality rules for web text: repetition within a document, and lines shared across a host.

Navigation, notices and other boilerplate stand in many documents of one host.  Each
normalised line is hashed and its distinct documents are counted per host; lines
over the limit are removed, and documents that little is left of are rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import WORD, saved

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
SYMBOLS = "#*$%&|<>"
#: A line is boilerplate if it stands in at least so many documents of its host, however large the host is.
MIN_DOCUMENTS = 20
#: A document keeps at least this share of its words, or is rejected.
MIN_LEFT = 0.3

FIND_WORDS = re.compile(WORD)
NOT_SYMBOLS = re.compile(f"[^{re.escape(SYMBOLS)}]+")
STATS_SCHEMA = ("doc_id bigint, host string, text_hash bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
                "n_dup_lines bigint, n_repeat_words bigint, lines array<struct<hash:bigint,words:int>>")


def line_hash(line: str) -> int:
    """A line's identity: case and white space don't count."""
    return xxhash.xxh64_intdigest(" ".join(line.lower().split()).encode("utf-8", "surrogatepass")) - (1 << 63)


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + WINDOW - max(at, end)
            end = at + WINDOW
    return covered


def text_stats(text: str) -> tuple[int, int, int, int, int, list[dict]]:
    """Words, their characters, symbols, repeated lines, repeated words, and distinct lines."""
    words = FIND_WORDS.findall(text)
    seen: set[str] = set()
    repeated = 0
    lines: Counter[int] = Counter()
    for line in text.split("\n"):
        if n := len(FIND_WORDS.findall(line)):
            repeated += line in seen
            seen.add(line)
            lines[line_hash(line)] += n
    return (len(words), sum(map(len, words)), len(NOT_SYMBOLS.sub("", text)), repeated, repeated_words(words),
            [{"hash": h, "words": n} for h, n in lines.items()])


def document_stats(docs: DataFrame) -> DataFrame:
    """Base figures and line hashes of every row of docs(doc_id, source, text); null texts are empty."""
    names = [part.split()[0] for part in re.split(r", (?![^<]*>)", STATS_SCHEMA)]
    types = [pa.int64(), pa.string(), *[pa.int64()] * 6, pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int32())]))]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_stats(t.as_py() or "") for t in batch.column(3)]
            columns = zip(*stats) if stats else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *[pa.array(c, t) for c, t in zip(columns, types[3:])]], names=names)

    return (docs.select(F.col("doc_id").cast("bigint"), "source", F.xxhash64("text"), "text").mapInArrow(compute, STATS_SCHEMA))


def frequent_lines(stats: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(host, hash, first_doc): lines that many distinct documents of a host share.

    Equal texts are one document.  first_doc is the smallest doc_id with the line.
    """
    lines = stats.select("host", "text_hash", "doc_id", F.explode("lines.hash").alias("hash"))
    return (lines.groupBy("host", "hash", "text_hash").agg(F.min("doc_id").alias("doc_id"))
            .groupBy("host", "hash").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))
            .where(F.col("documents") >= min_documents).select("host", "hash", "first_doc"))


def check_quality(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_left: float = MIN_LEFT) -> DataFrame:
    """One row for each row of docs(doc_id, source, text), with its figures and whether it is kept.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, and removed_lines, the hashes of its lines that go.

    base_failed: under 50 words, or over half of the words in repeated three-word
    windows.  A shared line stays in the first document that has it, so copies of a
    good text never all go.  Rows are judged one by one: repeated rows get equal
    verdicts, a null source is a host of its own, a null text is empty and fails.
    """
    stats = saved(document_stats(docs), "document-stats")
    frequent = saved(frequent_lines(stats, min_documents), "frequent-lines")
    lines = stats.select("doc_id", "host", F.explode("lines").alias("line"))
    removed = (lines.join(frequent, (F.col("line.hash") == frequent["hash"]) & lines["host"].eqNullSafe(frequent["host"])
                          & (F.col("doc_id") != F.col("first_doc")))
               .groupBy("doc_id", lines["host"].alias("in_host"), "hash").agg(F.max("line.words").alias("words"))
               .groupBy("doc_id").agg(F.sum("words").alias("gone"), F.collect_set("hash").alias("removed_lines")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    left = F.col("n_words") - F.coalesce("gone", F.lit(0))
    return (stats.drop("lines", "host", "text_hash").join(removed, "doc_id", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= F.col("n_words") * min_left)).drop("gone"))


def without_lines(text: str | None, removed: list[int] | None) -> str | None:
    """The text without the lines whose hashes are given."""
    if not text or not removed:
        return text
    gone = set(removed)
    return "\n".join(line for line in text.split("\n") if line_hash(line) not in gone)
