"""The stored salary model: versions of its weights, of which the last complete one is in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators import model
from salarium.plans.storage import child_names, path_exists
from salarium.schemas import SOURCE_SCHEMAS

#: One record in this many is held out from training and judges the models.
HELD_OUT = 5


def _versions(spark: SparkSession, store: str) -> list[int]:
    names = [name for name in child_names(spark, store) if name.startswith("version=")]
    return sorted(int(name.partition("=")[2]) for name in names if path_exists(spark, f"{store}/{name}/_SUCCESS"))


def store_model(weights: DataFrame, store: str) -> None:
    """Put ``weights`` into use.  Earlier versions stay, and readers see the new one only once it is complete."""
    known = _versions(weights.sparkSession, store)
    weights.coalesce(1).write.parquet(f"{store}/version={known[-1] + 1 if known else 1}")


def stored_model(spark: SparkSession, store: str) -> DataFrame:
    """The weights in use."""
    return spark.read.schema(SOURCE_SCHEMAS["model_weights"]).parquet(f"{store}/version={_versions(spark, store)[-1]}")


def retrain(features: DataFrame, store: str) -> DataFrame:
    """Fit a model anew, compare it with the stored one on held-out records, and store it if it is better.

    Every fifth record by id is held out from training.  One row per model
    with its errors; the one with the smaller rmse is chosen, on a tie the
    stored one.
    """
    spark = features.sparkSession
    held_out = F.col("record_id") % HELD_OUT == 0
    weights = {"candidate": model.train_linear(features.where(~held_out)), "stored": stored_model(spark, store)}
    judged = features.where(held_out)
    errors = {name: model.evaluate(model.score_records(judged, w)).first() for name, w in weights.items()}
    better = errors["candidate"]["rmse"] is not None and errors["candidate"]["rmse"] < errors["stored"]["rmse"]
    if better:
        store_model(weights["candidate"], store)
    rows = [(name, *row, better == (name == "candidate")) for name, row in errors.items()]
    return spark.createDataFrame(rows, "model string, jobs long, rmse double, mae double, r2 double, chosen boolean")
