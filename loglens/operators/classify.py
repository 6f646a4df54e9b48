"""Learning run outcomes from log words: hashed bag-of-words and logistic regression.

Features are built with aggregations only: each (run, word) becomes a hashed
feature index, counts are combined per (run, index), and a run's sparse
vector is assembled from at most ``num_features`` (index, value) pairs, a
bound independent of how much the run logged. Spark ML fits the model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


@F.udf(VectorUDT())
def _sparse(size, indices, values):
    order = sorted(range(len(indices)), key=lambda i: indices[i])
    return SparseVector(size, [indices[i] for i in order], [float(values[i]) for i in order])


def run_features(run_words: DataFrame, extra: DataFrame | None = None,
                 numeric: DataFrame | None = None, num_features: int = NUM_FEATURES) -> DataFrame:
    """run_id, features from (run_id, value) word rows, (run_id, value) tags and
    (run_id, name, w) numeric features.

    A word's weight is log(1 + occurrences in the run); tags (such as the
    job name) weigh 1; numeric features keep their value. Every name is hashed
    into the same space, so the vector size never depends on the data.
    """
    idx = F.pmod(F.xxhash64("value"), F.lit(num_features)).cast("int")
    counted = (run_words.groupBy("run_id", idx.alias("i")).agg(F.count(F.lit(1)).alias("c"))
               .select("run_id", "i", F.log1p("c").alias("w")))
    parts = [counted]
    if extra is not None:
        parts.append(extra.select("run_id", idx.alias("i")).distinct().select("run_id", "i", F.lit(1.0).alias("w")))
    if numeric is not None:
        num_idx = F.pmod(F.xxhash64(F.concat(F.lit("#"), F.col("name"))), F.lit(num_features)).cast("int")
        parts.append(numeric.select("run_id", num_idx.alias("i"), F.col("w").cast("double").alias("w")))
    if len(parts) > 1:
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        counted = merged.groupBy("run_id", "i").agg(F.sum("w").alias("w"))
    per_run = counted.groupBy("run_id").agg(F.collect_list("i").alias("ix"), F.collect_list("w").alias("wv"))
    return per_run.select("run_id", _sparse(F.lit(num_features), "ix", "wv").alias("features"))


def fit_and_score(train: DataFrame, score: DataFrame, reg: float = 0.5) -> DataFrame:
    """Fit on (features, label) and return score's run_id with p_failure."""
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                               elasticNetParam=0.0, maxIter=100).fit(train)
    scored = model.transform(score)
    return scored.select("run_id", vector_to_array("probability")[1].alias("p_failure"))
