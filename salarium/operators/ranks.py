"""Ranks within groups of any size: where values stand, and medians, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Parts that the values around a median are ranked in.
PARTS = 1024

#: Parts that a group's rows are dealt into to meet the group's own row.
SHARES = 64


def with_group_row(rows: DataFrame, groups: DataFrame, group: str, dealt_by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to the one row that ``groups`` has for each ``group``.

    Rows of a group are dealt by their ``dealt_by``, which should vary, so a
    very common group is spread over many tasks.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(dealt_by), F.lit(SHARES)))
    copies = groups.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    return dealt.join(copies, [group, "_share"], how).drop("_share")


def running_sum(rows: DataFrame, groups: list[str], bucket: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows before this one in ``order``.

    ``bucket`` cuts every group into parts that follow each other in that
    order.  Rows are sorted within parts only, and the sums of earlier parts
    come from one small row for each.  ``groups`` and ``bucket`` hold no nulls.
    """
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*groups, bucket).agg(F.sum(value).alias("_sum")).select(
        *groups, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried")
    )
    within = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(carried, [*groups, bucket])
        .withColumn(out, F.col("_carried") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_carried")
    )


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """(``group``, median): the exact median of each group's non-null ``value``, the mean of the middle two if even.

    A quantile sketch brackets each median closely.  Equal values are counted
    as one row, and only those inside the bracket are ranked, in parts of it.
    """
    known = values.where(F.col(value).isNotNull()).select(group, F.col(value).alias("v"))
    bracket = F.percentile_approx("v", [0.499, 0.501], 10_000)
    groups = known.groupBy(group).agg(bracket.alias("b"), F.count(F.lit(1)).alias("n")).select(
        group, "n", F.col("b")[0].alias("low"), F.col("b")[1].alias("high")
    )
    # What lies below the bracket becomes one row; within it, each distinct value is one.
    inside, width = F.col("v") >= F.col("low"), F.col("high") - F.col("low")
    part = F.when(~inside, -1).when(width > 0, F.floor((F.col("v") - F.col("low")) / width * PARTS)).otherwise(0)
    counted = (
        with_group_row(known.groupBy(group, "v").agg(F.count(F.lit(1)).alias("copies")), groups, group, "v")
        .where("v <= high")
        .groupBy(group, "n", part.alias("part"), F.when(inside, F.col("v")).alias("v"))
        .agg(F.sum("copies").alias("copies"))
    )
    ranked = running_sum(counted, [group], "part", ["v"], "copies", "before")
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    holds = [(F.col("before") < rank) & (rank <= F.col("before") + F.col("copies")) for rank in (lower, upper)]
    return ranked.where(holds[0] | holds[1]).groupBy(group).agg(((F.min("v") + F.max("v")) / 2).alias("median"))
