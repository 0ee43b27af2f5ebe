"""Linear salary model: scoring, evaluation, encoder fitting and training.

A model is a small table (feature, weight) with an ``intercept`` row.  It is
bounded by the number of feature columns, so it is read once on the driver
and turned into a column expression: scoring is then a projection inside
whole-stage codegen with no join.  Training aggregates the normal equations
(X'X and X'y) in one distributed pass and solves the small system on the
driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.functions.categories import normalize_categories
from salarium.schemas import ENCODED_COLUMNS, MODEL_FEATURES

INTERCEPT = "intercept"


def load_weights(weights: DataFrame, feature_columns: list[str]) -> tuple[float, dict]:
    """(intercept, {feature: weight}) for the features present in ``feature_columns``.

    Only rows naming the intercept or a known column are read, so the
    collected model is bounded by the width of the feature table.
    """
    wanted = [INTERCEPT] + list(feature_columns)
    matching = weights.filter(F.col("feature").isin(wanted))
    found = matching.groupBy("feature").agg(F.first("weight").alias("weight"), F.count("*").alias("n")).collect()
    repeated = sorted(row["feature"] for row in found if row["n"] > 1)
    if repeated:
        raise ValueError(f"the model has several weights for {', '.join(repeated)}")
    rows = [(row["feature"], row["weight"]) for row in found]
    intercept = 0.0
    coef = {}
    for feature, weight in rows:
        if feature == INTERCEPT:
            intercept = float(weight)
        else:
            coef[feature] = float(weight)
    return intercept, coef


def linear_score(intercept: float, coef: dict) -> Column:
    """intercept + sum(weight * column); NULL if any weighted column is NULL."""
    expr = F.lit(float(intercept))
    for feature in sorted(coef):
        expr = expr + F.lit(coef[feature]) * F.col(feature).cast("double")
    return expr


def score(features: DataFrame, weights: DataFrame, out: str = "predicted_salary") -> DataFrame:
    intercept, coef = load_weights(weights, [c for c in features.columns if c in MODEL_FEATURES])
    return features.withColumn(out, linear_score(intercept, coef))


def score_records(features: DataFrame, weights: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Prediction, actual (the label) and residual per salary record."""
    scored = score(features, weights)
    return scored.select(
        "record_id",
        "predicted_salary",
        F.col("label").alias("actual"),
        (F.col("predicted_salary") - F.col("label")).alias("residual"),
        *(keep or []),
    )


def error_by_group(scored: DataFrame, group_col: str) -> DataFrame:
    r = F.col("residual")
    return scored.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg(r).alias("mean_error"),
        F.avg(F.abs(r)).alias("mean_abs_error"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """jobs, rmse, mae and r2 in one aggregate; the actual's variance uses a stable algorithm."""
    r = F.col("residual")
    agg = scored.agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg(r * r).alias("mse"),
        F.avg(F.abs(r)).alias("mae"),
        F.sum(r * r).alias("sse"),
        (F.var_pop(F.col("actual").cast("double")) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        "jobs",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("sst") != 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
    )


def fit_encoders(clean: DataFrame, columns=None) -> DataFrame:
    """Codes 0..n-1 for the distinct normalised values of each encoded column.

    Values are ordered by Unicode code point (Spark compares UTF-8 bytes,
    which sorts the same).  Rows are stacked into (column_name, value) and
    deduplicated before the per-column ranking, so each ranking sees only a
    column's vocabulary.
    """
    columns = list(columns or ENCODED_COLUMNS)
    norm = normalize_categories(clean.select(*columns))
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    pairs = (
        norm.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, value)")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    from pyspark.sql import Window

    w = Window.partitionBy("column_name").orderBy("value")
    return pairs.select(
        "column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code")
    )


def train_linear(features: DataFrame, label: str = "label", feature_columns=None) -> DataFrame:
    """Least-squares weights for ``feature_columns`` plus an intercept.

    One aggregate computes every entry of X'X and X'y; the (k+1)x(k+1)
    system is solved with a pseudo-inverse, which picks the minimum-norm
    minimiser when features are collinear.
    """
    feature_columns = list(feature_columns or MODEL_FEATURES)
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in feature_columns]
    names = [INTERCEPT] + feature_columns
    y = F.col(label).cast("double")
    k = len(cols)
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
    complete = features.dropna(subset=feature_columns + [label])
    sums = complete.agg(*aggs).first()
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"] or 0.0
        xty[i] = sums[f"xy_{i}"] or 0.0
    # Scale columns before solving to keep the system well conditioned.
    scale = np.sqrt(np.maximum(np.diag(xtx), 1e-300))
    a = xtx / np.outer(scale, scale)
    b = xty / scale
    w = np.linalg.lstsq(a, b, rcond=None)[0] / scale
    spark: SparkSession = features.sparkSession
    schema = T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("weight", T.DoubleType())]
    )
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, w)], schema)
