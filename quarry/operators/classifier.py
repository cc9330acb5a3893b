"""A text classifier for the post label, trained with Spark ML.

Examples are distinct post versions (post_id, ingested_at) whose label is
exactly '0' or '1'.  Features are the same Unicode tokens the association job
uses, hashed into a fixed-width count vector (no vocabulary to collect) and
weighted by inverse document frequency; the model is an L2-regularised
logistic regression, trained by distributed gradient aggregation.  Scoring
is a narrow map, so it scales with the rows it scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import post_text, tokens

NUM_FEATURES = 1 << 18


def examples(posts: DataFrame) -> DataFrame:
    """(post_id, ingested_at, tokens, label) for every distinct version, label as text."""
    versions = posts.dropDuplicates(["post_id", "ingested_at"])
    return versions.select("post_id", "ingested_at", tokens(post_text()).alias("tokens"),
                           F.col("label").cast("string").alias("label"))


def labelled(rows: DataFrame) -> DataFrame:
    """Rows whose label is exactly '0' or '1', with a numeric target y."""
    return (rows.where(F.col("label").isin("0", "1"))
            .withColumn("y", F.col("label").cast("double")))


def train(rows: DataFrame, reg: float = 0.1, max_iter: int = 30) -> PipelineModel:
    """Fits hashing -> IDF -> logistic regression on labelled rows."""
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="y", regParam=reg,
                           elasticNetParam=0.0, maxIter=max_iter),
    ])
    return pipeline.fit(rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(post_id, ingested_at, p_one, prediction) with prediction '1' when p_one >= 0.5."""
    p_one = vector_to_array(F.col("probability"))[1]
    return (model.transform(rows)
            .select("post_id", "ingested_at", p_one.alias("p_one"))
            .withColumn("prediction", F.when(F.col("p_one") >= 0.5, F.lit("1")).otherwise(F.lit("0"))))


def roc_auc(scored: DataFrame, truth: DataFrame) -> float:
    """Area under the ROC curve of p_one against the true label (Spark's evaluator)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = scored.join(truth.select("post_id", "ingested_at", "y"), ["post_id", "ingested_at"])
    return BinaryClassificationEvaluator(rawPredictionCol="p_one", labelCol="y",
                                         metricName="areaUnderROC").evaluate(joined)
