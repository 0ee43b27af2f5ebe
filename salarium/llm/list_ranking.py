"""Ranking of linked lists that no single machine can walk."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.llm.storage import stored

#: Elements that one task walks in the end.
WALKED_AT_ONCE = 20_000


def prefix_sums(links: DataFrame, values: list[str]) -> DataFrame:
    """(id, before_<value>...) for each element of one linked list: the sums of ``values`` over all elements before it.

    ``links`` has whole numbers ``id``, ``prev``, ``next`` (null at the ends)
    and ``values``.  Each round takes out about a third of the elements, no
    two of them neighbours, and adds what they hold to the element before.
    Once few are left, one task walks them; then the others come back in
    reverse order, each finding its sums through its next element.
    """
    left, rounds, salt = stored(links.select("id", "prev", "next", *values), "list_ranking"), [], 0
    while left.count() > WALKED_AT_ONCE:
        own, before, after = (F.xxhash64(F.col(name), F.lit(salt)) for name in ("id", "prev", "next"))
        # The ends of the list stay; a hash says which of two neighbours may go.
        out = F.col("prev").isNotNull() & F.col("next").isNotNull() & (own > before) & (own > after)
        marked = stored(left.withColumn("out", out), "list_ranking")
        gone = marked.where("out")
        none = F.lit(None).cast("long")
        nothing = [F.lit(0).cast("long").alias(name) for name in values]
        news = [
            marked.where("not out").select("id", "prev", "next", none.alias("new_prev"), none.alias("new_next"), *values),
            gone.select(F.col("prev").alias("id"), none, none, none, "next", *values),
            gone.select(F.col("next").alias("id"), none, none, "prev", none, *nothing),
        ]
        left = stored(
            reduce(DataFrame.unionAll, news)
            .groupBy("id")
            .agg(
                F.coalesce(F.max("new_prev"), F.max("prev")).alias("prev"),
                F.coalesce(F.max("new_next"), F.max("next")).alias("next"),
                *(F.sum(name).alias(name) for name in values),
            ),
            "list_ranking",
        )
        rounds.append(gone)
        salt += 1

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        place = dict(zip(rows["id"], range(len(rows))))
        following = rows["next"].tolist()
        order = [int(rows["prev"].isna().to_numpy().argmax())]
        while (after := following[order[-1]]) in place:
            order.append(place[after])
        rows = rows.iloc[order]
        return pd.DataFrame({"id": rows["id"]} | {f"before_{name}": rows[name].cumsum() - rows[name] for name in values})

    schema = ", ".join(["id long", *(f"before_{name} long" for name in values)])
    known = stored(left.groupBy().applyInPandas(walk, schema), "list_ranking")
    for gone in reversed(rounds):
        sums = known.withColumnRenamed("id", "next")
        found = gone.join(sums, "next").select("id", *((F.col(f"before_{name}") - F.col(name)).alias(f"before_{name}") for name in values))
        known = stored(known.unionAll(found), "list_ranking")
    return known
