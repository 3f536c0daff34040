"""Column expressions shared by the operators.

All of them are built from `pyspark.sql.functions`, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropgrid import config

__all__ = [
    "add_minutes",
    "as_of_literal",
    "band_weight",
    "depot_penalty_expr",
    "exact_mean",
    "event_time",
    "exact_ratio",
    "minute_floor",
    "minute_of_day",
    "prep_minutes_expr",
    "round_half_away",
    "route_penalty_expr",
    "weather_multiplier_expr",
]


def as_of_literal(as_of) -> Column:
    """A TIMESTAMP_NTZ literal for an instant given as text or a Column."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def add_minutes(ts: Column, minutes: Column) -> Column:
    """`ts` plus a whole number of minutes, keeping the NTZ type."""
    return F.timestamp_add("MINUTE", minutes, ts)


def minute_floor(ts: Column) -> Column:
    """Floors an NTZ timestamp to its minute and stays NTZ.

    `date_trunc` returns a zoned timestamp, which shifts values around
    daylight-saving changes; subtracting the seconds does not.
    """
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), ts))


def minute_of_day(ts: Column) -> Column:
    """hour * 60 + minute, 0 to 1439; seconds are ignored."""
    return (F.hour(ts) * 60 + F.minute(ts)).cast("int")


def round_half_away(c: Column) -> Column:
    """Rounds a decimal to an integer, halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(c, 0).cast("int")


def exact_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den for integers, rounded half away from zero to `places` digits.

    Integer arithmetic keeps it exact: sign(s) * ((2|s|k + n) div 2n) / k.
    A zero or NULL denominator gives NULL.
    """
    k = 10**places
    s = num.cast("decimal(38,0)")
    n = den.cast("decimal(38,0)")
    a = F.abs(s) * (2 * k) + n
    b = n * 2
    # a - a % b is a multiple of b, so the decimal division below is exact.
    q = ((a - a % b) / b).cast("decimal(38,0)")
    scaled = F.when(n != 0, F.signum(s).cast("decimal(38,0)") * q)
    return (scaled * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(18,{places})")


def exact_mean(total: Column, count: Column, places: int) -> Column:
    """Mean of integers given their sum and count, rounded half away from zero."""
    return exact_ratio(total, count, places)


def prep_minutes_expr(order_id: Column, signed: bool = True) -> Column:
    """Repeatable preparation minutes from the MD5 of the decimal order id.

    h is the first 8 hex digits of the lower-case MD5. Read as a signed
    32-bit integer (the default), prep = 5 + h % 11 with the remainder
    taking the sign of h, so -5 to 15. Read unsigned, it is 5 to 15.
    """
    h = F.conv(F.substring(F.md5(order_id.cast("string")), 1, 8), 16, 10).cast("bigint")
    if signed:
        h = F.when(h >= F.lit(2**31), h - F.lit(2**32)).otherwise(h)
    return (F.lit(config.PREP_BASE) + h % F.lit(config.PREP_SPREAD)).cast("int")


def band_weight(ts: Column) -> Column:
    """Day-part demand weight of the hour of `ts`."""
    h = F.hour(ts)
    expr = None
    for lo, hi, weight in config.DEMAND_BANDS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr.otherwise(F.lit(config.DEMAND_BAND_DEFAULT)).cast("int")


def _severity_case(severity: Column, table: dict, other, cast: str) -> Column:
    expr = None
    for name, value in table.items():
        cond = severity == F.lit(name)
        lit = F.lit(value).cast(cast)
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    return expr.otherwise(F.lit(other).cast(cast))


def weather_multiplier_expr(event_type: Column, severity: Column) -> Column:
    """Travel multiplier of a disruption: only weather slowdowns scale travel."""
    mult = _severity_case(severity, config.WEATHER_MULTIPLIER, config.WEATHER_NEUTRAL, config.MULTIPLIER_TYPE)
    return F.when(event_type == F.lit(config.WEATHER_SLOWDOWN), mult).otherwise(
        F.lit(config.WEATHER_NEUTRAL).cast(config.MULTIPLIER_TYPE)
    )


def route_penalty_expr(event_type: Column, severity: Column) -> Column:
    """Travel minutes a route closure adds; 0 for other types and severities."""
    pen = _severity_case(severity, config.ROUTE_PENALTY_MIN, 0, "int")
    return F.when(event_type == F.lit(config.ROUTE_CLOSED), pen).otherwise(F.lit(0))


def depot_penalty_expr(event_type: Column, severity: Column) -> Column:
    """Preparation minutes a depot outage adds.

    Other types give 0; a depot outage of unknown or NULL severity gives NULL.
    """
    pen = _severity_case(severity, config.DEPOT_PENALTY_MIN, None, "int")
    return F.when(event_type == F.lit(config.DEPOT_DOWN), pen).otherwise(F.lit(0))


def event_time(ts: Column) -> Column:
    """An NTZ timestamp as a zoned TIMESTAMP with the same wall clock read as UTC.

    Streaming watermarks need a zoned timestamp; reading the wall clock as
    UTC keeps the conversion independent of the session time zone, so no
    daylight-saving gap or overlap can reorder events.
    """
    sec = F.extract(F.lit("SECOND"), ts)
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), sec, F.lit("UTC"))
