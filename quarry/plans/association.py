"""Word-label association jobs over a data folder holding the `posts` table.

Each job takes (spark, folder) and returns a lazy DataFrame.  Jobs that write
output put it in a fresh folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import utc_date
from quarry.functions.text import tokens
from quarry.operators import association as A
from quarry.operators.cooccurrence import cooccurrence_counts
from quarry.operators.ledger import CountTable
from quarry.operators.posts import latest_versions
from quarry.session import fresh_dir, stored
from quarry.sources.posts import read_quoted_csv
from quarry.sources.tables import read_table
from quarry.sources.text_output import read_word_list, write_word_list

PMI_SCHEMA = "word STRING, label STRING, pmi DOUBLE, label_key STRING"

# Time that splits posts into an initial load and a later update, by ingested_at.
UPDATE_CUTOFF = "2024-07-01 00:00:00+00:00"


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.association_counts(_posts(spark, folder))


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return A.pmi_scores(_counts(spark, folder))


def labelled_text(spark: SparkSession, folder: str) -> DataFrame:
    return A.labelled_text(_posts(spark, folder))


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    docs = A.labelled_text(_posts(spark, folder))
    return A.tokenize(docs).select("post_id", "word", "label")


def word_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _counts(spark, folder)


def label_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.label_token_totals(A.labelled_text(_posts(spark, folder)))


def corpus_total(spark: SparkSession, folder: str) -> DataFrame:
    docs = A.labelled_text(_posts(spark, folder))
    return docs.agg(F.coalesce(F.sum(F.size(tokens("text"))), F.lit(0)).cast("bigint").alias("n"))


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    docs = A.labelled_text(_posts(spark, folder))
    return docs.select(F.explode(tokens("text")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_w"))


def frequent_words(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    return A.frequent_words(word_totals(spark, folder), min_count)


def restrict_to_vocabulary(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    counts = A.with_word_totals(_counts(spark, folder))
    return counts.where(F.col("n_w") >= F.lit(min_count)).select("word", "label", "n_wl")


def attach_label_totals(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    counts = stored(_counts(spark, folder), "word-label-counts")
    frequent = A.with_word_totals(counts).where(F.col("n_w") >= F.lit(min_count))
    return A.attach_totals(frequent, A.label_totals(counts)).select("word", "label", "n_wl", "n_l", "n")


def pmi_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _scores(spark, folder)


def scores_for_label(spark: SparkSession, folder: str, label: str = "1") -> DataFrame:
    return A.scores_for_label(_scores(spark, folder), label)


def max_label_score(spark: SparkSession, folder: str, label: str = "1") -> DataFrame:
    return A.max_score(A.scores_for_label(_scores(spark, folder), label))


def top_words_with_ties(spark: SparkSession, folder: str, label: str = "1") -> DataFrame:
    return A.distinctive_words(_posts(spark, folder), label)


def distinctive_words_from_csv(spark: SparkSession, csv_path: str, out_path: str,
                               label: str = "1", min_count: int = 5) -> DataFrame:
    """The flagship job: headed CSV posts in, the tied top words of `label` out.

    Writes the words one per line to `out_path` (replacing it) and returns the
    (word, label, pmi) rows.  The answer is checkpointed once, so writing it and
    returning it do not tokenise the corpus twice.
    """
    posts = read_quoted_csv(spark, csv_path)
    best = A.distinctive_words(posts, label, min_count).checkpoint()
    write_word_list(best, out_path)
    return best


def distinctive_words_all_labels(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinctive_words_all_labels(_posts(spark, folder))


def distinctive_words_by_community(spark: SparkSession, folder: str, label: str = "1") -> DataFrame:
    best = A.distinctive_words(_posts(spark, folder), label, by=("community",))
    return best.select("community", "word", "pmi")


def distinctive_words_by_month(spark: SparkSession, folder: str, label: str = "1") -> DataFrame:
    posts = _posts(spark, folder).withColumn("month", F.trunc(utc_date(F.col("created_at")), "month"))
    best = A.distinctive_words(posts, label, by=("month",))
    return best.select("month", "word", "pmi")


def distinctive_words_latest_posts(spark: SparkSession, folder: str, label: str = "1") -> DataFrame:
    return A.distinctive_words(latest_versions(_posts(spark, folder)), label)


def top_k_words_per_label(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    return A.top_k(_scores(spark, folder), k).select("label", "rank", "word", "pmi")


def read_posts_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    return read_quoted_csv(spark, csv_path)


def write_word_list_job(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    """Writes the frequent-word vocabulary to a fresh text folder and reads it back."""
    out = fresh_dir(spark, "word-list")
    write_word_list(frequent_words(spark, folder, min_count), out)
    return read_word_list(spark, out)


def word_count_profiles(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    counts = A.with_word_totals(_counts(spark, folder)).where(F.col("n_w") >= F.lit(min_count))
    return A.profiles(counts, "n_wl", "labels")


def word_score_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.profiles(_scores(spark, folder), "pmi", "scores")


def flatten_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.flatten_profiles(word_score_profiles(spark, folder), "scores")


def preview_posts(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return read_table(spark, folder, "posts", spread_out=False).limit(n)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.label_distribution(_posts(spark, folder))


def word_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.word_post_counts(_posts(spark, folder))


def word_cooccurrence_counts(spark: SparkSession, folder: str, top_n: int = 500) -> DataFrame:
    docs = A.labelled_text(_posts(spark, folder), keep=()).withColumn(
        "doc_id", F.monotonically_increasing_id())
    rows = docs.select("doc_id", F.explode(tokens("text")).alias("word"))
    return cooccurrence_counts(rows, "doc_id", top_n)


def write_pmi_scores_table(spark: SparkSession, folder: str) -> DataFrame:
    """Persists all scores as a table partitioned by label.

    A partition is named '=' and the label, or 'null': a folder name alone cannot tell an
    empty label from none, so the label itself stays in the files.
    """
    path = fresh_dir(spark, "pmi-scores")
    key = F.coalesce(F.concat(F.lit("="), "label"), F.lit("null"))
    (_scores(spark, folder).withColumn("label_key", key)
     .write.mode("overwrite").partitionBy("label_key").parquet(path))
    return spark.read.schema(PMI_SCHEMA).parquet(path).select("word", "label", "pmi")


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """(word_a, word_b, n_ab, pmi): set phrases among neighbouring words of the posts."""
    return A.collocations(A.labelled_text(_posts(spark, folder)))


def community_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """(community_a, community_b, similarity): how alike two communities talk, by the words
    typical of each."""
    docs = A.labelled_text(_posts(spark, folder), label="community", keep=())
    scores = A.pmi_scores(A.word_label_counts(A.tokenize(docs, keep=("label",))))
    return A.label_similarity(scores).toDF("community_a", "community_b", "similarity")


def community_label_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per community, with its topic and language: its posts by their newest version, those
    labelled '1' and '0', and the share of '1' among these two."""
    posts = read_table(spark, folder, "posts").select("post_id", "ingested_at", "community", "label")
    about = read_table(spark, folder, "communities", spread_out=False).select("community", "topic", "lang")
    count = lambda c: F.count(F.when(c, 1))
    per = latest_versions(posts).groupBy("community").agg(
        F.count(F.lit(1)).alias("n_posts"), count(F.col("label") == "1").alias("n_one"),
        count(F.col("label") == "0").alias("n_zero"))
    names = posts.select("community").union(about.select("community")).distinct()
    return (names.join(about, "community", "left").join(per, "community", "left")
            .fillna(0, ["n_posts", "n_one", "n_zero"])
            .withColumn("share_one", F.try_divide("n_one", F.col("n_one") + F.col("n_zero")))
            .select("community", "topic", "lang", "n_posts", "n_one", "n_zero", "share_one"))


def update_word_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Initial counts before the cut-off, then the later posts merged in as one update."""
    posts = _posts(spark, folder)
    cut = F.lit(UPDATE_CUTOFF).cast("timestamp")
    table = CountTable(fresh_dir(spark, "word-label-counts"), keys=("word", "label"), value="n_wl")
    table.merge(A.association_counts(posts.where(F.col("ingested_at") < cut)), "initial")
    later = A.association_counts(posts.where(F.col("ingested_at") >= cut))
    table.merge(later, "update-2024-07-01")
    return table.read(spark)


# --- expected results as DuckDB SQL over the `posts` view (DuckDB dialect) ------------------------------------

_WS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# DuckDB lower-cases 'İ' and a word-final 'Σ' differently from the tokeniser (which
# gives 'i' plus a combining dot, and 'ς'), so the SQL maps those two first.
_I_DOT = "i\u0307"

# The kept tokens of the column `text`, as a DuckDB list.
TOKEN_LIST_SQL = rf"""list_filter(regexp_split_to_array(lower(
                   regexp_replace(replace(regexp_replace(text, '[^\p{{L}}\p{{N}}_{_WS}]', '', 'g'),
                                          'İ', '{_I_DOT}'),
                                  '(\p{{L}})Σ([^\p{{L}}]|$)', '\1ς\2', 'g')), '[{_WS}]+'),
                   lambda x: regexp_matches(x, '^\p{{L}}{{3,}}$'))"""

TOKENS_SQL = f"""
docs AS (SELECT post_id, community, created_at, ingested_at, label,
                coalesce(title, '') || ' ' || coalesce(body, '') AS text FROM posts),
tok AS (SELECT post_id, community, created_at, ingested_at, label,
               unnest({TOKEN_LIST_SQL}) AS word FROM docs)"""

SCORES_SQL = TOKENS_SQL + """,
counts AS (SELECT word, label, count(*)::BIGINT AS n_wl FROM tok GROUP BY word, label),
lt AS (SELECT label, sum(n_wl)::BIGINT AS n_l FROM counts GROUP BY label),
tot AS (SELECT sum(n_l)::BIGINT AS n FROM lt),
wt AS (SELECT word, sum(n_wl)::BIGINT AS n_w FROM counts GROUP BY word),
scores AS (SELECT c.word, c.label, c.n_wl, w.n_w, l.n_l, t.n,
                  ln((c.n_wl / w.n_w) * (t.n / l.n_l)) AS pmi
           FROM counts c JOIN wt w USING (word)
           JOIN lt l ON c.label IS NOT DISTINCT FROM l.label CROSS JOIN tot t
           WHERE w.n_w >= 5)"""

WORD_LABEL_COUNTS_SQL = "WITH" + TOKENS_SQL + "\nSELECT word, label, count(*)::BIGINT AS n_wl FROM tok GROUP BY word, label"

LABEL_TOTALS_SQL = "WITH" + TOKENS_SQL + "\nSELECT label, count(*)::BIGINT AS n_l FROM tok GROUP BY label"

CORPUS_TOTAL_SQL = "WITH" + TOKENS_SQL + "\nSELECT count(*)::BIGINT AS n FROM tok"

WORD_TOTALS_SQL = "WITH" + TOKENS_SQL + "\nSELECT word, count(*)::BIGINT AS n_w FROM tok GROUP BY word"

FREQUENT_WORDS_SQL = WORD_TOTALS_SQL + " HAVING count(*) >= 5"

PMI_SCORES_SQL = "WITH" + SCORES_SQL + "\nSELECT word, label, pmi FROM scores"

ATTACH_LABEL_TOTALS_SQL = "WITH" + SCORES_SQL + "\nSELECT word, label, n_wl, n_l, n FROM scores"

RESTRICT_TO_VOCABULARY_SQL = "WITH" + SCORES_SQL + "\nSELECT word, label, n_wl FROM scores"

SCORES_FOR_LABEL_SQL = "WITH" + SCORES_SQL + "\nSELECT word, label, pmi FROM scores WHERE label = '1'"

MAX_LABEL_SCORE_SQL = "WITH" + SCORES_SQL + "\nSELECT max(pmi) AS max_pmi FROM scores WHERE label = '1'"

TOP_WORDS_WITH_TIES_SQL = "WITH" + SCORES_SQL + """
SELECT word, label, pmi FROM scores
WHERE label = '1' AND pmi = (SELECT max(pmi) FROM scores WHERE label = '1')"""

DISTINCTIVE_WORDS_ALL_LABELS_SQL = "WITH" + SCORES_SQL + """
SELECT s.word, s.label, s.pmi FROM scores s
JOIN (SELECT label, max(pmi) AS m FROM scores GROUP BY label) b
  ON s.label IS NOT DISTINCT FROM b.label AND s.pmi = b.m"""

TOP_K_WORDS_PER_LABEL_SQL = "WITH" + SCORES_SQL + """
SELECT label, rank::INTEGER AS rank, word, pmi FROM (
  SELECT label, word, pmi, row_number() OVER (PARTITION BY label ORDER BY pmi DESC, word) AS rank
  FROM scores) WHERE rank <= 25"""

LABEL_DISTRIBUTION_SQL = "WITH" + TOKENS_SQL + """
SELECT p.label, p.n_rows, p.n_posts, coalesce(t.n_tokens, 0)::BIGINT AS n_tokens FROM
  (SELECT label, count(*)::BIGINT AS n_rows, count(DISTINCT post_id)::BIGINT AS n_posts
   FROM posts GROUP BY label) p
LEFT JOIN (SELECT label, count(*) AS n_tokens FROM tok GROUP BY label) t
  ON p.label IS NOT DISTINCT FROM t.label"""

WORD_POST_COUNTS_SQL = "WITH" + TOKENS_SQL + """
SELECT word, label, count(DISTINCT post_id)::BIGINT AS n_posts FROM tok GROUP BY word, label"""

LABELLED_TEXT_SQL = """
SELECT post_id, coalesce(title, '') || ' ' || coalesce(body, '') AS text, label FROM posts"""

TOKENIZE_POSTS_SQL = "WITH" + TOKENS_SQL + "\nSELECT post_id, word, label FROM tok"

DISTINCTIVE_WORDS_LATEST_POSTS_SQL = TOP_WORDS_WITH_TIES_SQL.replace(
    "FROM posts)", "FROM (SELECT * FROM posts QUALIFY row_number() OVER "
    "(PARTITION BY post_id ORDER BY ingested_at DESC) = 1))", 1)

UPDATE_WORD_LABEL_COUNTS_SQL = WORD_LABEL_COUNTS_SQL


def _grouped_ties_sql(group: str) -> str:
    """Words tied for the top PMI with label '1' within each value of `group` (a SQL expression)."""
    return "WITH" + TOKENS_SQL + f""",
g AS (SELECT {group} AS grp, word, label FROM tok),
counts AS (SELECT grp, word, label, count(*)::BIGINT AS n_wl FROM g GROUP BY ALL),
lt AS (SELECT grp, label, sum(n_wl)::BIGINT AS n_l FROM counts GROUP BY ALL),
tot AS (SELECT grp, sum(n_l)::BIGINT AS n FROM lt GROUP BY ALL),
wt AS (SELECT grp, word, sum(n_wl)::BIGINT AS n_w FROM counts GROUP BY ALL),
s1 AS (SELECT c.grp, c.word, ln((c.n_wl / w.n_w) * (t.n / l.n_l)) AS pmi
       FROM counts c JOIN wt w ON c.grp = w.grp AND c.word = w.word
       JOIN lt l ON c.grp = l.grp AND c.label IS NOT DISTINCT FROM l.label
       JOIN tot t ON c.grp = t.grp
       WHERE w.n_w >= 5 AND c.label = '1')
SELECT grp, word, pmi FROM s1 WHERE pmi = (SELECT max(pmi) FROM s1 x WHERE x.grp = s1.grp)"""


DISTINCTIVE_WORDS_BY_COMMUNITY_SQL = _grouped_ties_sql("community")

DISTINCTIVE_WORDS_BY_MONTH_SQL = _grouped_ties_sql("date_trunc('month', created_at)::DATE")

WORD_COUNT_PROFILES_SQL = "WITH" + SCORES_SQL + """
SELECT word, list(struct_pack(label := label, n_wl := n_wl) ORDER BY label NULLS FIRST) AS labels
FROM scores GROUP BY word"""

WORD_SCORE_PROFILES_SQL = "WITH" + SCORES_SQL + """
SELECT word, list(struct_pack(label := label, pmi := pmi) ORDER BY label NULLS FIRST) AS scores
FROM scores GROUP BY word"""

WORD_COOCCURRENCE_COUNTS_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS doc,
                     coalesce(title, '') || ' ' || coalesce(body, '') AS text FROM posts),
tok AS (SELECT doc, unnest({TOKEN_LIST_SQL}) AS word FROM docs),
v AS (SELECT word FROM tok GROUP BY word ORDER BY count(*) DESC, word LIMIT 500),
c AS (SELECT doc, word, count(*) AS c FROM tok WHERE word IN (SELECT word FROM v) GROUP BY ALL)
SELECT a.word AS word_a, b.word AS word_b, sum(a.c * b.c)::BIGINT AS value
FROM c a JOIN c b USING (doc) GROUP BY ALL"""

READ_POSTS_CSV_SQL = "SELECT post_id, community, author, created_at, ingested_at, title, body, label FROM posts"


def label_totals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """(month, label, n_l): tokens per label in each UTC month of creation, to show how the
    label mix drifts.  Token counts come from array sizes, with no explode or word shuffle."""
    posts = _posts(spark, folder).withColumn("month", F.trunc(utc_date(F.col("created_at")), "month"))
    docs = A.labelled_text(posts, keep=("month",))
    return A.label_token_totals(docs, by=("month",)).select("month", "label", "n_l")


LABEL_TOTALS_BY_MONTH_SQL = "WITH" + TOKENS_SQL + """
SELECT date_trunc('month', created_at)::DATE AS month, label, count(*)::BIGINT AS n_l
FROM tok GROUP BY ALL"""

WORD_COLLOCATIONS_SQL = f"""
WITH docs AS (SELECT coalesce(title, '') || ' ' || coalesce(body, '') AS text FROM posts),
t AS (SELECT {TOKEN_LIST_SQL} AS t FROM docs),
p AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS p FROM t WHERE len(t) > 1),
c AS (SELECT p[1] AS word_a, p[2] AS word_b, count(*) AS n_ab FROM p GROUP BY ALL),
s AS (SELECT *, sum(n_ab) OVER (PARTITION BY word_a) AS n_a, sum(n_ab) OVER (PARTITION BY word_b) AS n_b,
             sum(n_ab) OVER () AS n FROM c)
SELECT word_a, word_b, n_ab::BIGINT AS n_ab, ln((n_ab / n_a) * (n / n_b)) AS pmi
FROM s WHERE n_ab >= 5 AND n_ab * n > n_a * n_b"""

COMMUNITY_SIMILARITY_SQL = "WITH" + TOKENS_SQL + """,
c AS (SELECT word, community, count(*) AS n_wc FROM tok GROUP BY ALL),
s AS (SELECT *, sum(n_wc) OVER (PARTITION BY word) AS n_w, sum(n_wc) OVER (PARTITION BY community) AS n_c,
             sum(n_wc) OVER () AS n FROM c),
w AS (SELECT word, community, ln((n_wc / n_w) * (n / n_c)) AS v FROM s
      WHERE n_w >= 5 AND ln((n_wc / n_w) * (n / n_c)) > 0),
norms AS (SELECT community, sqrt(sum(v * v)) AS norm FROM w GROUP BY community),
dots AS (SELECT a.community AS a, b.community AS b, sum(a.v * b.v) AS dot FROM w a JOIN w b USING (word)
         WHERE a.community < b.community GROUP BY ALL)
SELECT x.community AS community_a, y.community AS community_b, coalesce(dot, 0) / (x.norm * y.norm) AS similarity
FROM norms x JOIN norms y ON x.community < y.community
LEFT JOIN dots ON dots.a = x.community AND dots.b = y.community"""

COMMUNITY_LABEL_RATES_SQL = """
WITH latest AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1),
names AS (SELECT community FROM posts UNION SELECT community FROM communities)
SELECT n.community, any_value(c.topic) AS topic, any_value(c.lang) AS lang, count(l.post_id) AS n_posts,
       count(*) FILTER (l.label = '1') AS n_one, count(*) FILTER (l.label = '0') AS n_zero,
       count(*) FILTER (l.label = '1') / nullif(count(*) FILTER (l.label IN ('0', '1')), 0) AS share_one
FROM names n LEFT JOIN communities c USING (community) LEFT JOIN latest l ON l.community = n.community
GROUP BY n.community"""
