"""Ranks and medians within very uneven groups, against plain Python."""

import statistics

import numpy as np
from pyspark.sql import functions as F

from salarium.operators.market import market_position
from salarium.operators.ranks import exact_medians


def test_medians_of_groups_of_any_size(spark):
    draw = np.random.default_rng(2)
    groups = {
        "hot": draw.normal(size=60_001).tolist(),
        "even": draw.normal(size=30_000).tolist(),
        "equal": [1.0] * 20_000 + draw.random(5000).tolist(),
        "two": [3.0, 8.0],
        "one": [-1.5],
        "split": [1.0] * 5000 + [2.0] * 5000,
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [("hot", None), ("none", None)]
    found = exact_medians(spark.createDataFrame(rows, "g string, x double").repartition(7), "g", "x").collect()
    assert {row["g"]: row["median"] for row in found} == {name: statistics.median(values) for name, values in groups.items()}


def test_no_task_ranks_a_whole_title(spark):
    salaries = spark.range(50_000).select(
        F.lit("SE").alias("experience_level"), F.lit("Common").alias("job_title"), (F.col("id") * 7 % 300_000).alias("salary_in_usd")
    )
    asked = [("Senior", "Common", 150_000.0, "x"), ("Senior", "Common", 150_000.0, "x"), ("se", "Common", 1.0, "x"),
             ("SE", "Common", -5.0, "x"), ("SE", "Common", 1e300, "x"), ("SE", "Rare", 1.0, "x")]
    predictions = spark.createDataFrame(asked, "experience_level string, job_title string, predicted_salary double, level string")
    placed = market_position(predictions, salaries)
    usd = np.arange(50_000) * 7 % 300_000
    want = [(*row, *((50_000, float((usd < row[2]).mean())) if row[0] != "se" and row[1] == "Common" else (0, None))) for row in asked]
    assert sorted(map(repr, map(tuple, placed.collect()))) == sorted(map(repr, want))


def test_no_task_meets_a_whole_currency(spark):
    from salarium.operators.ranks import with_group_row

    kept = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(10_000).select("id", F.lit("USD").alias("currency"))
        groups = spark.createDataFrame([("USD", 1.5)], "currency string, rate double")
        joined = with_group_row(rows, groups, "currency", "id")
        tasks = joined.where("rate = 1.5").groupBy(F.spark_partition_id()).count().collect()
        plan = exact_medians(rows, "currency", "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert sum(task["count"] for task in tasks) == 10_000 and len(tasks) > 1
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert joins and all("_share" in line or "part" in line for line in joins)
