"""Joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in this many is frequent, so there are fewer frequent keys than this.
FREQUENT = 1000


def with_value(rows: DataFrame, values: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with column ``value`` of the row of ``values`` that has the same ``key``; null if there is none.

    ``key`` is binary and unique in ``values``.  The values of frequent keys
    are broadcast, at most ``FREQUENT`` of them, and the rows that have them
    are spread over all tasks.  The other rows are shuffled by key.
    """
    n = rows.count()
    frequent = rows.groupBy(key).count().where(F.col("count") * FREQUENT > n).select(key)
    known = values.join(F.broadcast(frequent), key).select(key, F.struct(value).alias("known"))
    spread = (rows.join(F.broadcast(known), key, "left")
              .withColumn("row_key", F.when(F.col("known").isNull() & F.col(key).isNotNull(), F.col(key))
                          .otherwise(F.monotonically_increasing_id().cast("string").cast("binary"))))
    others = values.select(F.col(key).alias("row_key"), F.col(value).alias("other"))
    return spread.join(others, "row_key", "left").select(
        *rows.columns, F.when(F.col("known").isNotNull(), F.col(f"known.{value}"))
        .when(F.col(key).isNotNull(), F.col("other")).alias(value))
