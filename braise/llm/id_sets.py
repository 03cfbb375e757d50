"""Tests of long rows for membership in a set of ids, without moving the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braise.llm.storage import stored

#: Every task may know so many bitmaps of 4 KB, each for 32,768 ids in a row.
KNOWN_BITMAPS = 16_384


def among(df: DataFrame, column: str, ids: DataFrame, known_bitmaps: int = KNOWN_BITMAPS, inside: bool = True) -> DataFrame:
    """The rows of ``df`` whose ``column`` is one of ``ids``, or with ``inside=False`` the others, nulls included.

    A join on the ids would shuffle ``df`` with its texts once the ids are too many to broadcast.  Ids that lie close
    together take a bit each, so every task gets all of them.  Only ids that are spread too widely for that are joined.
    """
    ids = stored(ids.toDF("__id"), "ids")
    bucket = F.bitmap_bucket_number("__id")
    if ids.select(bucket).distinct().count() > known_bitmaps:
        return df.join(ids, df[column] == ids["__id"], "left_semi" if inside else "left_anti")
    bitmaps = stored(ids.select(bucket.alias("__bucket"), F.bitmap_bit_position("__id").alias("__at")).repartition("__bucket")
                     .groupBy("__bucket").agg(F.bitmap_construct_agg("__at").alias("__bits")), "ids")
    at = F.bitmap_bit_position(df[column])
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return (df.join(F.broadcast(bitmaps), F.bitmap_bucket_number(df[column]) == bitmaps["__bucket"], "left")
            .where(found if inside else ~found).select(*(df[c] for c in df.columns)))
