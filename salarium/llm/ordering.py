"""Order-dependent steps that never gather a whole table, or a hot group, in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Rows that one window of a running total holds on average at most.
BUCKET_ROWS = 4096


def shuffle_partitions(frame: DataFrame) -> int:
    """Partitions that the session asks for after a shuffle."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_total(rows: DataFrame, groups: list[str], key: str, value: str, out: str, ties: list[str]) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows before this one, by ``key`` and ``ties``.

    ``key`` must be a 64-bit hash: its leading bits cut every group into
    buckets of similar size.  Sums of whole buckets are carried over in a small
    table, so a group that holds most of the rows is still many tasks' work.
    ``rows`` is read twice.  Groups may be null.
    """
    bits = max(0, (rows.count() // BUCKET_ROWS).bit_length())
    bucketed = rows.withColumn("_bucket", F.shiftright(key, 64 - bits) if bits else F.lit(0).cast("long"))
    per_bucket = bucketed.groupBy(*groups, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *(F.col(name).alias(f"_group{i}") for i, name in enumerate(groups)),
        F.col("_bucket").alias("_carried_bucket"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"),
    )
    same = F.col("_bucket") == F.col("_carried_bucket")
    for i, name in enumerate(groups):
        same &= F.col(name).eqNullSafe(F.col(f"_group{i}"))
    within = (
        Window.partitionBy(*groups, "_bucket").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.join(carried, same)
        .withColumn(out, F.col("_carried") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_bucket", "_carried_bucket", "_carried", *(f"_group{i}" for i in range(len(groups))))
    )


def in_ranges_with_next(rows: DataFrame, order: str) -> DataFrame:
    """Deal rows to one partition per range of the whole-number column ``order``, shuffling them once.

    Adds ``_range`` and ``_borrowed``.  The first row of each range also goes,
    with ``_borrowed`` true, to the end of the range before it, and the very
    first row to the end of the last one.  So every row finds its successor in
    its own partition: sort by ``_borrowed``, then ``order``.  Null sorts first.
    """
    parts = shuffle_partitions(rows)
    keys = rows.select(F.coalesce(F.col(order), F.lit(-(1 << 63))).cast("long").alias("_key"))
    cuts = keys.approxQuantile("_key", [i / parts for i in range(1, parts)], 0.1 / parts)
    cuts = np.unique(np.array(cuts, dtype=np.float64)).astype(np.int64)

    @F.arrow_udf(IntegerType())
    def range_of(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, key.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    heads = keys.groupBy(range_of("_key").alias("range")).agg(F.min("_key").alias("head")).orderBy("range").collect()
    ranges = [row["range"] for row in heads]
    firsts = np.array([row["head"] for row in heads], np.int64)
    before = np.array(ranges[-1:] + ranges[:-1], np.int32)

    place = StructType([StructField("own", IntegerType()), StructField("before", IntegerType())])

    @F.arrow_udf(place)
    def places(key: pa.Array) -> pa.Array:
        key = key.to_numpy(zero_copy_only=False)
        own = np.searchsorted(cuts, key, "right").astype(np.int32)
        at = np.minimum(np.searchsorted(firsts, key), len(firsts) - 1)
        return pa.StructArray.from_arrays(
            [pa.array(own), pa.array(before[at], mask=firsts[at] != key)], fields=[pa.field(n, pa.int32()) for n in place.names]
        )

    entry = "struct<_range:int,_borrowed:boolean>"
    return (
        rows.withColumn("_place", places(F.coalesce(F.col(order), F.lit(-(1 << 63))).cast("long")))
        .withColumn(
            "_place",
            F.explode(
                F.when(F.isnull("_place.before"), F.array(F.struct("_place.own", F.lit(False)).cast(entry))).otherwise(
                    F.array(
                        F.struct("_place.own", F.lit(False)).cast(entry),
                        F.struct("_place.before", F.lit(True)).cast(entry),
                    )
                )
            ),
        )
        .select(*rows.columns, "_place.*")
        .repartitionById(parts, F.col("_range"))
    )
