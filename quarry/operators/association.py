"""Word-label association: counts, totals and pointwise mutual information.

For a word w and a class label l over a labelled corpus:

    n_wl  occurrences of w under l          n_w  occurrences of w over all labels
    n_l   tokens under l (before filters)   n    tokens in the corpus
    pmi(w, l) = ln((n_wl / n_w) * (n / n_l))

Only observed pairs of frequent words (n_w >= min_count) are scored.  The
label is kept verbatim and a null label is a class of its own, so every join
on the label is null-safe.  The score is evaluated in exactly the form above:
equal shares then give bit-identical doubles, which is what makes "all words
tied for the maximum" well defined.

Every function takes an optional `by`: columns that split the input into
separate corpora (a community, a month).  All counts and totals are then taken
within each corpus.

Scale notes.  The token table is never materialised as a shuffle input:
explode is narrow and counts are aggregated map-side before each
exchange.  The counts are stored once; label totals, the corpus total
and the scores are derived from them, so the corpus is tokenised once.  Label
totals and maxima have one row per (corpus, label): they are stored, measured and
broadcast if small, so the counts are not shuffled by a label that holds
nearly all of them, nor scores by a value that many words share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import post_text, tokens
from quarry.session import small_side, stored

NULL_SAFE = frozenset({"label"})


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
              extra: Column | None = None) -> DataFrame:
    """Join on `keys`, null-safe for the label, keeping each key column once."""
    lc = left.columns
    rr = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    conds = []
    for k in keys:
        lk, rk = F.col(k), F.col(f"_r_{k}")
        conds.append(lk.eqNullSafe(rk) if k in NULL_SAFE else lk == rk)
    if extra is not None:
        conds.append(extra)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = left.join(rr, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    rest = [F.col(f"_r_{c}").alias(c) for c in right.columns if c not in keys and c not in lc]
    return joined.select(*[F.col(c) for c in lc], *rest)


# --- projections -----------------------------------------------------------------------------

def labelled_text(posts: DataFrame, title: str = "title", body: str = "body",
                  label: str = "label", keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """(keep..., text, label): title, one space, body (null as empty); label as text, verbatim."""
    return posts.select(*keep, post_text(title, body).alias("text"),
                        F.col(label).cast("string").alias("label"))


def tokenize(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("post_id", "label")) -> DataFrame:
    """One row per token occurrence: (keep..., word).  A document without tokens gives no row."""
    return docs.select(*keep, F.explode(tokens(text)).alias("word"))


# --- aggregations ----------------------------------------------------------------------------

def word_label_counts(token_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., word, label, n_wl): occurrences, not documents."""
    return token_rows.groupBy(*by, "word", "label").agg(F.count(F.lit(1)).alias("n_wl"))


def label_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., label, n_l): tokens per label before any word filter."""
    return counts.groupBy(*by, "label").agg(F.sum("n_wl").alias("n_l"))


def label_token_totals(docs: DataFrame, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """(by..., label, n_l) straight from documents: sums token-array sizes, no explode or word shuffle."""
    return (docs.select(*by, "label", F.size(tokens(text)).alias("_n"))
            .groupBy(*by, "label").agg(F.sum("_n").alias("n_l"))
            .where(F.col("n_l") > 0))


def corpus_total(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., n): tokens per corpus; without `by`, exactly one row (0 for an empty corpus)."""
    if by:
        return totals.groupBy(*by).agg(F.sum("n_l").alias("n"))
    return totals.agg(F.coalesce(F.sum("n_l"), F.lit(0)).cast("bigint").alias("n"))


def word_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., word, n_w): occurrences of each word over all labels."""
    return counts.groupBy(*by, "word").agg(F.sum("n_wl").alias("n_w"))


def frequent_words(totals: DataFrame, min_count: int = 5) -> DataFrame:
    """Words with n_w >= min_count (inclusive)."""
    return totals.where(F.col("n_w") >= F.lit(min_count))


def restrict_to_vocabulary(counts: DataFrame, vocab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts of vocabulary words only (a semi-join; the vocabulary may be large)."""
    return counts.join(vocab.select(*by, "word"), [*by, "word"], "left_semi")


def with_word_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds n_w to each (word, label) count with a window per word: one exchange of the counts."""
    return counts.withColumn("n_w", F.sum("n_wl").over(Window.partitionBy(*by, "word")))


def attach_totals(counts: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds n_l (matched null-safely on the label) and the corpus total n to each count.

    n rides along with the label totals (a window over the few label rows of each
    corpus), so no cross join is needed.
    """
    t = totals.select(*by, "label", "n_l",
                      F.sum("n_l").over(Window.partitionBy(*by)).alias("n"))
    return _key_join(counts, small_side(t, "label-totals"), [*by, "label"])


def pmi_column() -> Column:
    """ln((n_wl / n_w) * (n / n_l)) in exactly this order of operations."""
    return F.log((F.col("n_wl") / F.col("n_w")) * (F.col("n") / F.col("n_l")))


def pmi_scores(counts: DataFrame, by: Sequence[str] = (), min_count: int = 5,
               keep_counts: bool = False) -> DataFrame:
    """(by..., word, label, pmi) for every observed pair of a frequent word.

    Totals are taken from all counts before the frequency filter; negative
    scores are kept.
    """
    counts = stored(counts, "word-label-counts")
    totals = label_totals(counts, by)
    frequent = with_word_totals(counts, by).where(F.col("n_w") >= F.lit(min_count))
    scored = attach_totals(frequent, totals, by).withColumn("pmi", pmi_column())
    cols = [*by, "word", "label"] + (["n_wl", "n_w", "n_l", "n"] if keep_counts else []) + ["pmi"]
    return scored.select(*cols)


def scores_for_label(scores: DataFrame, label: str | None = "1") -> DataFrame:
    """Scores of one class by exact string match ('1.0' and ' 1' are not '1')."""
    return scores.where(F.col("label").eqNullSafe(F.lit(label)))


def max_score(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., max_pmi); without `by`, exactly one row, null when there is no score."""
    return scores.groupBy(*by).agg(F.max("pmi").alias("max_pmi"))


def top_with_ties(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every row whose pmi equals the maximum of its group, however many tie.

    The maximum is a partial/final aggregate with one row per group, joined
    back on (group, pmi): an equi-join, never a rank over a whole label.  A single
    maximum is one row and always broadcast.
    """
    best = scores.groupBy(*by).agg(F.max("pmi").alias("_max"))
    if not by:
        return scores.join(F.broadcast(best), F.col("pmi") == F.col("_max"), "left_semi")
    best = small_side(best, "top-scores")
    return _key_join(scores, best, list(by), "left_semi", extra=F.col("pmi") == F.col("_r__max"))


def top_k(scores: DataFrame, k: int = 25, by: Sequence[str] = ("label",)) -> DataFrame:
    """(by..., rank, word, pmi): the k best words per group, ties broken by word.

    `row_number() <= k` lets Spark put a partial group limit before the
    shuffle, so each map task ships at most k rows per group.
    """
    w = Window.partitionBy(*by).orderBy(F.col("pmi").desc(), F.col("word").asc())
    return (scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(k))
            .select(*by, F.col("rank").cast("int").alias("rank"), "word", "pmi"))


def profiles(df: DataFrame, value: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., word, name): the word's (label, value) pairs sorted by label, null label first."""
    return (df.groupBy(*by, "word")
            .agg(F.sort_array(F.collect_list(F.struct("label", value))).alias(name)))


def flatten_profiles(prof: DataFrame, name: str = "scores", by: Sequence[str] = ()) -> DataFrame:
    """One row per list element; an empty list gives no row."""
    return prof.select(*by, "word", F.inline(name))


def collocations(docs: DataFrame, text: str = "text", min_count: int = 5) -> DataFrame:
    """(word_a, word_b, n_ab, pmi): neighbouring tokens found together more often than chance.

    Two tokens are neighbours if no kept token stands between them.  Pair counts are
    stored once; how often a word comes first or second is summed from them, and only
    pairs found `min_count` times take part in the joins with those sums.
    """
    # A column of its own: inside the generator, each mention of the tokens would split the text again.
    docs, t = docs.select(tokens(text).alias("t")), F.col("t")
    rest = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = docs.select(F.inline(F.arrays_zip(F.slice(t, 1, rest).alias("word_a"), F.slice(t, 2, rest).alias("word_b"))))
    counts = stored(pairs.toDF("word_a", "word_b").groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("n_ab")),
                    "pair-counts")
    n = F.lit(counts.agg(F.coalesce(F.sum("n_ab"), F.lit(0))).first()[0]).cast("bigint")
    first = counts.groupBy("word_a").agg(F.sum("n_ab").alias("n_a"))
    second = counts.groupBy("word_b").agg(F.sum("n_ab").alias("n_b"))
    # Decimals, as the products of two counts may not fit 64 bits.
    wide = [F.col(c).cast("decimal(19,0)") for c in ("n_ab", "n_a", "n_b")]
    return (counts.where(F.col("n_ab") >= F.lit(min_count)).join(first, "word_a").join(second, "word_b")
            .where(wide[0] * n.cast("decimal(19,0)") > wide[1] * wide[2])
            .select("word_a", "word_b", "n_ab", F.log((F.col("n_ab") / F.col("n_a")) * (n / F.col("n_b"))).alias("pmi")))


def label_similarity(scores: DataFrame) -> DataFrame:
    """(label_a, label_b, similarity): cosine of every two labels' positive PMI scores.

    Labels are few and fixed (communities, classes), so a word meets at most that many
    partners.  One made-up word that every label has with weight 0 yields the pairs that share
    no word.
    """
    weights = stored(scores.where("pmi > 0"), "positive-scores")
    norms = small_side(weights.groupBy("label").agg(F.sqrt(F.sum(F.col("pmi") * F.col("pmi"))).alias("norm")), "norms")
    unit = weights.join(norms, "label").select("word", "label", (F.col("pmi") / F.col("norm")).alias("w"))
    unit = unit.unionByName(norms.select(F.lit("").alias("word"), "label", F.lit(0.0).alias("w")))
    a = unit.select("word", F.col("label").alias("label_a"), F.col("w").alias("wa"))
    b = unit.select("word", F.col("label").alias("label_b"), F.col("w").alias("wb"))
    return (a.join(b, "word").where("label_a < label_b").groupBy("label_a", "label_b")
            .agg(F.least(F.sum(F.col("wa") * F.col("wb")), F.lit(1.0)).alias("similarity")))


# --- jobs ------------------------------------------------------------------------------------

def association_counts(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., word, label, n_wl) from raw posts.

    Splitting a text costs far more than counting, and no word reaches over a space.  So the
    pieces between spaces are counted first, and each distinct one is split into words once.
    A stream cannot count what it has counted, so there every text is split.
    """
    docs, key = labelled_text(posts, keep=tuple(by)), [*by, "label"]
    if posts.isStreaming:
        return word_label_counts(tokenize(docs, keep=key), by)
    pieces = (docs.select(*key, F.explode(F.split("text", " ")).alias("_piece"))
              .groupBy(*key, "_piece").agg(F.count(F.lit(1)).alias("_n")))
    return tokenize(pieces, "_piece", keep=(*key, "_n")).groupBy(*by, "word", "label").agg(F.sum("_n").alias("n_wl"))


def distinctive_words(posts: DataFrame, label: str | None = "1", min_count: int = 5,
                      by: Sequence[str] = ()) -> DataFrame:
    """(by..., word, label, pmi): words tied for the highest PMI with `label`."""
    scores = pmi_scores(association_counts(posts, by), by, min_count)
    return top_with_ties(scores_for_label(scores, label), by)


def distinctive_words_all_labels(posts: DataFrame, min_count: int = 5) -> DataFrame:
    """(word, label, pmi): for each label, the words tied for its highest PMI."""
    scores = pmi_scores(association_counts(posts), (), min_count)
    return top_with_ties(scores, ("label",))


def label_distribution(posts: DataFrame) -> DataFrame:
    """(label, n_rows, n_posts, n_tokens) in one aggregation, tokens counted by array size."""
    docs = labelled_text(posts)
    return (docs.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("post_id").alias("n_posts"),
                 F.sum(F.size(tokens("text"))).cast("bigint").alias("n_tokens")))


def word_post_counts(posts: DataFrame) -> DataFrame:
    """(word, label, n_posts): distinct posts per (word, label).

    The words of a post's versions are brought together first, as one array without repeats.
    Each then counts once, so no task holds a row for every word of every post.  Posts
    without an id count as none and stay apart.
    """
    words = labelled_text(posts).select("post_id", "label", F.array_distinct(tokens("text")).alias("t"))
    key = ["post_id", "label", F.when(F.col("post_id").isNull(), F.xxhash64("t"))]
    versions = words.repartition(*key).groupBy(*key).agg(F.collect_set("t").alias("versions"))
    return (versions.select("post_id", "label", F.explode(F.array_distinct(F.flatten("versions"))).alias("word"))
            .groupBy("word", "label").agg(F.count("post_id").alias("n_posts")))
