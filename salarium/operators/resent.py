"""Prediction requests that a client sent again within seconds.

Each of them is scored and logged once more, which skews the prediction log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds within which the same body counts as sent again.
RESENT_WITHIN = 10

# Reference SQL (DuckDB) of ``resent_requests``.
RESENT_REQUESTS_SQL = """
SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at, previous_request_id
FROM (
    SELECT request_id, received_at, lag(request_id) OVER sent AS previous_request_id,
           lag(received_at) OVER sent AS previous_at
    FROM prediction_requests
    WINDOW sent AS (PARTITION BY body ORDER BY received_at, request_id)
)
WHERE received_at <= previous_at + INTERVAL 10 SECOND
"""


def resent_requests(requests: DataFrame) -> DataFrame:
    """Requests whose exact body arrived at most ``RESENT_WITHIN`` seconds before, with the latest such request.

    Equal bodies are compared hour by hour, so that one sent all the time
    spreads over many tasks; requests of an hour's last seconds also count as
    earlier ones in the next hour.
    """
    hour = F.floor(F.unix_seconds("received_at") / 3600)
    last = F.floor((F.unix_seconds("received_at") + RESENT_WITHIN) / 3600)
    placed = requests.select(
        "request_id", "received_at", "body", hour.alias("own_hour"), F.explode(F.sequence(hour, last)).alias("hour")
    )
    sent = Window.partitionBy("body", "hour").orderBy("received_at", "request_id")
    found = placed.select(
        "request_id",
        "received_at",
        F.lag("request_id").over(sent).alias("previous_request_id"),
        F.lag("received_at").over(sent).alias("previous_at"),
        (F.col("hour") == F.col("own_hour")).alias("own"),
    )
    soon = F.col("received_at") <= F.col("previous_at") + F.expr(f"INTERVAL {RESENT_WITHIN} SECONDS")
    return found.where(F.col("own") & soon).select("request_id", "received_at", "previous_request_id")
