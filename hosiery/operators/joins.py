"""Band (interval) joins on a key and a time distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  seconds: int, right_key: str | None = None, how: str = "inner") -> DataFrame:
    """Pairs rows with equal key whose timestamps differ by at most ``seconds``
    either way, bounds included; one row per pair.

    The time axis is cut into buckets of ``seconds``. A left row belongs to
    one bucket; a right row is copied to the buckets its band touches (two or
    three). Joining on (key, bucket) spreads a hot key over its time buckets,
    so no task receives all rows of one key, and each pair meets in exactly
    one bucket.
    """
    right_key = right_key or key
    size = seconds * 1_000_000
    lb = F.floor(F.unix_micros(F.col(left_ts)) / F.lit(size))
    low = F.floor((F.unix_micros(F.col(right_ts)) - F.lit(size)) / F.lit(size))
    high = F.floor((F.unix_micros(F.col(right_ts)) + F.lit(size)) / F.lit(size))
    lhs = left.withColumn("_band", lb)
    rhs = right.withColumn("_band", F.explode(F.sequence(low, high)))
    cond = ((lhs["_band"] == rhs["_band"]) & (lhs[key] == rhs[right_key])
            & (F.abs(F.unix_micros(lhs[left_ts]) - F.unix_micros(rhs[right_ts])) <= F.lit(size)))
    return lhs.join(rhs, cond, how).drop(lhs["_band"]).drop(rhs["_band"])
