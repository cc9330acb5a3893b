"""Streaming jobs over files landing in a folder, with a stop and a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset
from quarry.operators import association as A
from quarry.operators.ledger import CountTable
from quarry.sources.posts import POSTS_SCHEMA
from quarry.streaming import jobs as J

D0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def post(pid, created_h, ingested_h, text, label="1"):
    return (pid, "c", "u", D0 + dt.timedelta(hours=created_h), D0 + dt.timedelta(hours=ingested_h),
            text, None, label)


# Made-up arrivals in ingested order: a re-delivery, an edit and a post 3 days late.
BATCHES = [
    [post(1, 0, 0, "alpha beta alpha"), post(2, 1, 1, "beta gamma", "0")],
    [post(1, 0, 0, "alpha beta alpha"), post(3, 2, 5, "gamma delta", None)],
    [post(1, 0, 30, "alpha beta alpha alpha"), post(4, 3, 80, "late words here", "1")],
]


def land(spark, folder, batch):
    spark.createDataFrame(batch, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def run(spark, tmp_path):
    def go(start):
        src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
        land(spark, src, BATCHES[0])
        land(spark, src, BATCHES[1])
        start(J.read_posts_stream(spark, src), ckpt).awaitTermination()
        land(spark, src, BATCHES[2])
        start(J.read_posts_stream(spark, src), ckpt).awaitTermination()
        start(J.read_posts_stream(spark, src), ckpt).awaitTermination()
    return go


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], POSTS_SCHEMA)


def test_word_label_counts_equal_batch_counts(spark, tmp_path, run):
    table = str(tmp_path / "counts")
    run(lambda s, c: J.start_word_label_counts(s, table, c))
    got = J.read_keyed(spark, table, ["word", "label", "n_wl"])
    assert as_multiset(got.collect()) == as_multiset(A.association_counts(all_rows(spark)).collect())


def test_dedup_passes_each_version_once(spark, tmp_path, run):
    out = str(tmp_path / "dedup")
    run(lambda s, c: J.start_dedup_posts(s, out, c))
    got = spark.read.parquet(out)
    assert got.count() == 5
    assert got.select("post_id", "ingested_at").distinct().count() == 5


def test_latest_posts_upsert(spark, tmp_path, run):
    table = str(tmp_path / "latest")
    run(lambda s, c: J.start_latest_posts_upsert(s, table, c))
    got = {r.post_id: r.title for r in J.read_keyed(spark, table, ["post_id", "title"]).collect()}
    assert got == {1: "alpha beta alpha alpha", 2: "beta gamma", 3: "gamma delta", 4: "late words here"}


def test_windowed_counts_drop_late_rows(spark, tmp_path, run):
    table = str(tmp_path / "daily")
    run(lambda s, c: J.start_windowed_word_counts(s, table, c))
    got = CountTable(table, ["window_start", "word", "label"], "n_wl").read(spark)
    assert got.where(F.col("word") == "late").count() == 0
    alpha = got.where(F.col("word") == "alpha").first()
    assert alpha.n_wl == 2 + 2 + 3


def test_hourly_posts_count_a_post_once(spark, tmp_path, run):
    table = str(tmp_path / "hourly")
    run(lambda s, c: J.start_community_hourly_posts(s, table, c))
    got = {r.window_start.hour: r.n_posts for r in J.read_hourly_posts(spark, table).collect()}
    assert got == {10: 1, 11: 1, 12: 1}  # post 4 came too late


# Made-up lines: A(1,1) is overwritten later, B(1,2) first arrives in its later version.
LINE_BATCHES = [
    [(1, "first.txt", 1, "A,1,1,2"), (1, "second.txt", 5, "B,1,2,7"), (1, "second.txt", 1, "B,1,1,3")],
    [(1, "first.txt", 9, "A,1,1,5"), (1, "second.txt", 2, "B,1,2,100"), (1, "first.txt", 3, "A,2,2,1"), (2, "first.txt", 1, "no")],
    [(1, "second.txt", 7, "B,2,1,NaN"), (1, "second.txt", 8, "B,7,1,1")],
    [(1, "second.txt", 9, "B,2,1,0.5"), (1, "first.txt", 10, "A,2,1,-2")],
]
