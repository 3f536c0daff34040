"""Joining many instants to time intervals without a cross product.

An instant t meets a row valid over [lo, hi] when lo <= t <= hi. Spark plans
such a theta join as a nested loop. Here each row is exploded into the hour
keys its interval touches and joined to the instants on the hour key, an
equi-join Spark can hash or sort-merge, then the exact bounds are applied.
Each row meets only the instants of its own hours, so the work grows with
the rows times the hours each one spans, not with rows times instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hour_key(ts: Column) -> Column:
    """Hours since 1970-01-01 00:00 of an NTZ timestamp; zone-free."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 24 + F.hour(ts).cast("bigint")


def instant_keys(instants: DataFrame, ts_col: str = "as_of") -> DataFrame:
    """The instants with their hour key `_hk`."""
    return instants.withColumn("_hk", hour_key(F.col(ts_col)))


def join_instants_in_range(
    rows: DataFrame,
    lo: Column,
    hi: Column,
    instants: DataFrame,
    ts_col: str = "as_of",
    lo_inclusive: bool = True,
    hi_inclusive: bool = True,
) -> DataFrame:
    """Pairs each row with the instants t in its interval [lo, hi].

    Rows whose interval is empty (hi before lo) meet no instant. The instant
    columns are added to the row's columns.
    """
    spread = rows.withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_lo") <= F.col("_hi"))
    # Only the hours between the first and the last instant matter; an interval
    # without an end would otherwise spread over millions of them.
    bound = lambda limit: instants.agg(hour_key(limit(ts_col))).scalar()
    spread = spread.withColumn("_first", F.greatest(hour_key(F.col("_lo")), bound(F.min)))
    spread = spread.withColumn("_last", F.least(hour_key(F.col("_hi")), bound(F.max))).filter("_first <= _last")
    spread = spread.withColumn("_hk", F.explode(F.sequence("_first", "_last"))).drop("_first", "_last")
    joined = spread.join(instant_keys(instants, ts_col), "_hk", "inner")
    t = F.col(ts_col)
    low_ok = (F.col("_lo") <= t) if lo_inclusive else (F.col("_lo") < t)
    high_ok = (t <= F.col("_hi")) if hi_inclusive else (t < F.col("_hi"))
    return joined.filter(low_ok & high_ok).drop("_hk", "_lo", "_hi")
