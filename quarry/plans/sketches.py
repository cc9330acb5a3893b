"""Approximate statistics and the label classifier over a folder holding `posts`."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import association as A
from quarry.operators import classifier as C
from quarry.operators import sketches as S
from quarry.session import fresh_dir
from quarry.sources.tables import read_table


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def approx_distinct_words_per_label(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_words_per_label(_posts(spark, folder))


def approx_distinct_authors_per_community(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_authors_per_community(_posts(spark, folder))


def approx_frequent_words_per_label(spark: SparkSession, folder: str) -> DataFrame:
    return S.frequent_words_per_label(A.association_counts(_posts(spark, folder)))


def approx_pmi_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.pmi_quantiles(A.pmi_scores(A.association_counts(_posts(spark, folder))))


def _held_out(rows: DataFrame):
    test = F.pmod(F.col("post_id"), F.lit(10)) == 0
    return rows.where(~test), rows.where(test)


def train_label_classifier(spark: SparkSession, folder: str, model_path: str) -> PipelineModel:
    """Trains on labelled versions with post_id % 10 != 0 and saves the model."""
    train, _ = _held_out(C.labelled(C.examples(_posts(spark, folder))))
    model = C.train(train)
    model.write().overwrite().save(model_path)
    return model


def label_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the held-out split (post_id % 10 = 0) with a model saved for later use."""
    path = fresh_dir(spark, "label-classifier")
    train_label_classifier(spark, folder, path)
    _, test = _held_out(C.labelled(C.examples(_posts(spark, folder))))
    return C.score(PipelineModel.load(path), test)


def label_classifier_predict_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every distinct version whose label is null with a model trained on all
    labelled versions."""
    path = fresh_dir(spark, "label-classifier")
    examples = C.examples(_posts(spark, folder))
    C.train(C.labelled(examples)).write().overwrite().save(path)
    unlabelled = examples.where(F.col("label").isNull())
    return C.score(PipelineModel.load(path), unlabelled)
