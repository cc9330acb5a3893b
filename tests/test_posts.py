"""Posts as CSV files, newest versions, merged tables and the quarantine report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset, duck
from quarry.operators.keyed import merge_batch, parts_in_use, read_merged
from quarry.operators.posts import as_of, latest_versions, validation_reasons, version_history
from quarry.plans import posts as P
from quarry.sources.posts import POST_COLUMNS, POSTS_SCHEMA, read_quoted_csv, write_quoted_csv

T0 = dt.datetime(2024, 3, 1, 12, 0, 0, 123456)

# Made-up posts with awkward text: quotes, commas, newlines, CR, padding and Unicode.
ODD_POSTS = [
    (1, "c_a", "u1", T0, T0, 'say "hi", ok', "line one\nline two\r\n", " 1"),
    (1, "c_a", "u1", T0, T0 + dt.timedelta(days=1), "edited", "  padded  ", "1\r"),
    (2, "Café_", None, T0, T0, None, "", None),
    (2, "Café_", None, T0, T0, None, "", None),
    (3, "c_b", "[deleted]", T0, T0, "", "​zero width ΟΔΟΣ 🙂", "1.0"),
]


@pytest.fixture(scope="module")
def odd_posts(spark):
    return spark.createDataFrame(ODD_POSTS, POSTS_SCHEMA)


def _title_null_as_empty(rows):
    """An empty title may come back as null; compare titles with null read as empty."""
    return as_multiset([tuple("" if v is None and i == 5 else v for i, v in enumerate(r)) for r in rows])


def _title_empty(df):
    return df.withColumn("title", F.coalesce("title", F.lit("")))


def test_csv_round_trip_keeps_every_character(spark, odd_posts, tmp_path):
    path = str(tmp_path / "csv")
    write_quoted_csv(odd_posts.repartition(2), path)
    back = read_quoted_csv(spark, path)
    assert back.schema == POSTS_SCHEMA
    assert _title_null_as_empty(back.collect()) == _title_null_as_empty(odd_posts.collect())


def test_csv_round_trip_of_the_odd_table(spark, odd, tmp_path):
    posts = spark.read.parquet(f"{odd}/posts.parquet").select(*POST_COLUMNS)
    path = str(tmp_path / "odd-csv")
    write_quoted_csv(posts, path)
    back = read_quoted_csv(spark, path)
    back, posts = _title_empty(back), _title_empty(posts)
    assert back.exceptAll(posts).count() == 0
    assert posts.exceptAll(back).count() == 0


def test_csv_quotes_everything_but_null(spark, tmp_path):
    row = (7, "c", None, T0, T0, "", "plain", "1")
    write_quoted_csv(spark.createDataFrame([row], POSTS_SCHEMA).coalesce(1), str(tmp_path / "one"))
    text = next((tmp_path / "one").glob("part-*")).read_text().splitlines()[1]
    assert text == '"7","c",,"2024-03-01T12:00:00.123456Z","2024-03-01T12:00:00.123456Z","","plain","1"'
    assert tuple(read_quoted_csv(spark, str(tmp_path / "one")).first()) == row


def test_latest_versions(odd_posts):
    got = {r.post_id: r.label for r in latest_versions(odd_posts).collect()}
    assert got == {1: "1\r", 2: None, 3: "1.0"}


def test_a_merged_table_keeps_the_newest_row_of_each_post(spark, odd_posts, tmp_path):
    path = str(tmp_path / "target")
    for n, part in enumerate((F.col("title") == "edited", F.lit(True), F.col("post_id") == 1)):
        merge_batch(odd_posts.where(part), path, ["post_id"], "ingested_at", n)
    want = as_multiset(latest_versions(odd_posts).collect())
    assert as_multiset(read_merged(spark, path, POST_COLUMNS).collect()) == want
    merge_batch(odd_posts.where("post_id = 1"), path, ["post_id"], "ingested_at", 2)  # the last batch, once more
    assert as_multiset(read_merged(spark, path, POST_COLUMNS).collect()) == want


def test_many_small_batches_stay_few_parts(spark, tmp_path):
    path = str(tmp_path / "counts")
    for n in range(11):
        rows = spark.createDataFrame([(n % 3, n, n), (None, n, n)], "key int, value int, at int").coalesce(1)
        merge_batch(rows, path, ["key"], "at", n, merge_every=4)
        files = parts_in_use(spark, path).select(F.input_file_name()).distinct().collect()
        assert len({f[0].rsplit("/", 1)[0] for f in files}) <= 4
    want = [(0, 9), (1, 10), (2, 8), (None, 10)]
    assert sorted(map(tuple, read_merged(spark, path, ["key", "value"]).collect()), key=str) == want
    # A stop while the next merge was being written leaves its files unseen.
    (tmp_path / "counts" / ".spark-staging-x" / "_merged=1" / "_batch=11").mkdir(parents=True)
    assert read_merged(spark, path, ["key"]).count() == 4


def test_history_reads_back_every_moment(spark, odd, odd_posts):
    posts = spark.read.parquet(f"{odd}/posts.parquet").select(*POST_COLUMNS)
    history = version_history(posts).cache()
    first, last = posts.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    for share in (0, 0.3, 0.8, 1):
        moment = F.lit(first + share * (last - first))
        known = latest_versions(posts.where(F.col("ingested_at") <= moment)).drop("ingested_at")
        assert as_multiset(as_of(history, moment).select(*known.columns).collect()) == as_multiset(known.collect())
    # Made-up versions: unchanged for a day, edited, then as at first again.
    rows = [(9, "c", None, T0, T0 + dt.timedelta(days=d), t, None, None) for d, t in enumerate(["x", "x", "X", "x", "x"])]
    got = version_history(spark.createDataFrame(rows + rows[:2], POSTS_SCHEMA)).orderBy("valid_from").collect()
    day = [T0 + dt.timedelta(days=d) for d in range(5)]
    assert [(r.title, r.valid_from, r.valid_to) for r in got] == [("x", day[0], day[2]), ("X", day[2], day[3]), ("x", day[3], None)]


def test_validation_reasons(odd_posts):
    got = sorted((r.post_id, r.reason, r.n_copies) for r in validation_reasons(odd_posts).collect())
    assert got == [(1, "bad_label", 1), (1, "bad_label", 1), (2, "missing_label", 2),
                   (2, "no_text", 2), (2, "redelivered", 2), (3, "bad_label", 1)]


@pytest.mark.parametrize("name,sql", [
    ("posts_latest_versions", P.POSTS_LATEST_VERSIONS_SQL),
    ("posts_validation", P.POSTS_VALIDATION_SQL),
    ("post_history", P.POST_HISTORY_SQL),
])
def test_jobs_match_expected_sql(spark, odd, name, sql):
    got = getattr(P, name)(spark, odd).collect()
    assert as_multiset(got) == as_multiset(duck(odd, ["posts"], sql))
