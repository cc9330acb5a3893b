"""Language identification by known words first, character n-grams for the rest.

A known word adds its log frequency in each language.  A word never seen in
training is scored by its longest known character n-grams instead: five
characters, then four, down to single ones.  The model is fitted on a bounded
sample of labelled documents and is small enough to hand to every worker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
#: About so many labelled documents of each language are read to fit a model.
DOCUMENTS_PER_LANGUAGE = 3000
#: So many of each language's most frequent words in the sample are kept.
KNOWN_WORDS = 10_000
ORDERS = (5, 4, 3, 2, 1)
#: Unseen words whose scores a worker remembers.
REMEMBERED_WORDS = 100_000
LETTERS = re.compile(r"[^\W\d_]+")


def text_words(text: str) -> list[str]:
    """Lower-case runs of letters."""
    return LETTERS.findall(text.lower())


def ngrams(word: str, order: int) -> list[str]:
    """The word's character n-grams; its ends count as characters for n over 1."""
    padded = f"<{word}>" if order > 1 else word
    return [padded[i:i + order] for i in range(len(padded) - order + 1)]


def _log_share(counts: np.ndarray) -> np.ndarray:
    """Log frequency of each row in each column, with half a count for what is missing."""
    return np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts)))


@dataclass
class LanguageModel:
    """Languages, their shares in training, and log frequencies by word and n-gram."""

    languages: list[str]
    priors: np.ndarray
    words: dict[str, np.ndarray]
    grams: dict[int, dict[str, np.ndarray]]
    _unseen: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> np.ndarray:
        """The word's log frequency per language, or that of its longest known n-grams."""
        known = self.words.get(word)
        if known is None:
            known = self._unseen.get(word)
        if known is None:
            known = np.zeros(len(self.languages))
            for order in ORDERS:
                table = self.grams[order]
                if found := [table[g] for g in ngrams(word, order) if g in table]:
                    known = np.mean(found, axis=0)
                    break
            if len(self._unseen) >= REMEMBERED_WORDS:
                self._unseen.clear()
            self._unseen[word] = known
        return known

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; 'und' and 0 without letters or languages."""
        words = Counter(text_words(text or ""))
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        scores = np.array([self.word_score(w) for w in words])
        total = np.log(self.priors) + np.fromiter(words.values(), float, len(words)) @ scores
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_language_model(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
                       known_words: int = KNOWN_WORDS) -> LanguageModel:
    """Fits a model on labelled(text, lang); rows where either is null are left out.

    The sample takes whole texts by their hash, at a rate that gives each language
    about `documents_per_language` of them, so a rerun fits the same model.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), {}, {n: {} for n in ORDERS})
    rates = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, documents_per_language / sizes[k]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(rates, F.col("lang")) * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, Counter()).update(text_words(text))
            rows = [(lang, word, n) for lang, words in found.items() for word, n in words.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "word", "n"])

    counted = sample.mapInArrow(count, "lang string, word string, n bigint")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    by_word = (counted.groupBy("word", "lang").agg(F.sum("n").alias("n")).withColumn("rank", rank)
               .groupBy("word").agg(F.min("rank").alias("rank"), F.collect_list(F.struct("lang", "n")).alias("by_lang"))
               .where(F.col("rank") <= known_words).orderBy("word").collect())
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((len(by_word), len(languages)))
    for i, row in enumerate(by_word):
        for lang, n in row.by_lang:
            counts[i, place[lang]] = n
    words = [r.word for r in by_word]
    grams = {}
    for order in ORDERS:
        index: dict[str, int] = {}
        pairs = [(index.setdefault(g, len(index)), i) for i, w in enumerate(words) for g in ngrams(w, order)]
        table = np.zeros((len(index), len(languages)))
        if pairs:
            to, of = np.array(pairs).T
            np.add.at(table, to, counts[of])
        grams[order] = dict(zip(index, _log_share(table))) if index else {}
    known = dict(zip(words, _log_share(counts))) if words else {}
    priors = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, priors / priors.sum(), known, grams)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """The `keep` columns of docs (default: all) with lang_pred and score for each row's text.

    A text that is null or has no letter gets 'und' with score 0, and so does every
    text if the model knows no language.  Columns of docs named like the new ones
    are replaced.  Rows are predicted one by one, so order and repeats don't matter.
    """
    keep = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.select(*keep).schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array([x for x, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], names=[*keep, "lang_pred", "score"])

    return docs.select(*keep, *["text"] * ("text" not in keep)).mapInArrow(predict, schema)
