"""Scalar column expressions shared by batch and streaming jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TXN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DOB_FORMAT = "yyyy-MM-dd"
EARTH_RADIUS_KM = 6371.0


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_txn_time(col: str | Column = "trans_date_trans_time") -> Column:
    """Zone-less ``yyyy-MM-dd HH:mm:ss`` text read as UTC; anything else is null.

    The explicit ``+0000`` offset makes the instant independent of the session
    time zone; impossible days and stray characters give null, never an error.
    """
    return F.try_to_timestamp(
        F.concat(_c(col), F.lit(" +0000")), F.lit(TXN_TIME_FORMAT + " Z")
    )


def parse_dob(col: str | Column = "dob") -> Column:
    """Birth date as ``yyyy-MM-dd``; other text or an impossible date is null."""
    return F.try_to_date(_c(col), DOB_FORMAT)


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_seconds(_c(ts))


def date_epoch_seconds(d: str | Column) -> Column:
    """A date as the epoch seconds of its midnight UTC."""
    return F.unix_date(_c(d)).cast("bigint") * F.lit(86400)


def day_of_week_sunday1(ts: str | Column) -> Column:
    """Sunday = 1 ... Saturday = 7 in UTC, the model feature encoding."""
    return F.dayofweek(utc_date(ts))


def weekday_monday0(ts: str | Column) -> Column:
    """Monday = 0 ... Sunday = 6 in UTC, the exploration encoding."""
    return F.weekday(utc_date(ts))


def age_at(ts: str | Column, dob: str | Column) -> Column:
    """Years between birth year and transaction year (UTC), birthday ignored."""
    return F.year(utc_date(ts)) - F.year(_c(dob))


def age_as_of(dob: str | Column, as_of_year: int) -> Column:
    return F.lit(int(as_of_year)) - F.year(_c(dob))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance by the haversine formula.

    The haversine term is clamped to 1 so rounding never takes ``asin`` out of
    its domain for antipodal points. A null coordinate gives null, NaN gives NaN.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.when((a > 1) & ~F.isnan(a), 1.0).otherwise(a)))


# Amount bands of the dashboard: right-closed intervals, labels as displayed.
AMOUNT_BANDS: list[tuple[int, str, float, float | None]] = [
    (1, "Less than $100", 0.0, 100.0),
    (2, "$100-$500", 100.0, 500.0),
    (3, "$500-$1000", 500.0, 1000.0),
    (4, "Over $1000", 1000.0, None),
]


def amount_band_order(amt: str | Column = "amt") -> Column:
    """1-4 for (0,100], (100,500], (500,1000], above 1000; null otherwise."""
    a = _c(amt)
    expr = None
    for order, _label, lo, hi in AMOUNT_BANDS:
        cond = (a > lo) if hi is None else ((a > lo) & (a <= hi))
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    # NaN compares above every number in Spark, so it is excluded explicitly.
    return F.when(~F.isnan(a), expr)



def status_label(prediction: str | Column = "prediction") -> Column:
    """FRAUD for a flagged prediction, VALID for anything else (null included)."""
    return F.when(_c(prediction) == 1, F.lit("FRAUD")).otherwise(F.lit("VALID"))


# Four slots of the day by hour: night 0-5, morning 6-11, afternoon 12-17, evening 18-23.
TIME_OF_DAY_SLOTS: list[tuple[int, str, int, int]] = [
    (1, "night", 0, 5),
    (2, "morning", 6, 11),
    (3, "afternoon", 12, 17),
    (4, "evening", 18, 23),
]


def time_of_day_order(hour: str | Column) -> Column:
    h = _c(hour)
    expr = None
    for order, _label, lo, hi in TIME_OF_DAY_SLOTS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr


def time_of_day(hour: str | Column) -> Column:
    order = time_of_day_order(hour)
    expr = None
    for o, label, _lo, _hi in TIME_OF_DAY_SLOTS:
        expr = F.when(order == o, F.lit(label)) if expr is None else expr.when(order == o, F.lit(label))
    return expr


def merchant_match(col: str | Column, pattern: str, literal: bool = False) -> Column:
    """Case-insensitive search anywhere in the text; null never matches.

    By default ``pattern`` is a regular expression; with ``literal`` it is
    plain text. The pattern travels as a literal, never spliced into SQL.
    """
    c = _c(col)
    if literal:
        hit = F.instr(F.lower(c), F.lower(F.lit(pattern))) > 0
    else:
        hit = c.rlike("(?iu)" + pattern)
    return F.coalesce(hit, F.lit(False))


HIGH_VALUE_AMOUNT = 1000.0


def alert_type(amt: str | Column = "amt") -> Column:
    """HIGH_VALUE_FRAUD above 1000, SUSPECTED_FRAUD otherwise, for a flagged row."""
    return F.when(_c(amt) > HIGH_VALUE_AMOUNT, F.lit("HIGH_VALUE_FRAUD")).otherwise(
        F.lit("SUSPECTED_FRAUD")
    )


def risk_score(amt: str | Column = "amt") -> Column:
    """0.8 plus the amount in ten-thousands, capped at 0.2 extra; null amount gives null.

    The score saturates at an amount of 2000 and falls below 0.8 for a
    negative amount, as the alerting rule defines it.
    """
    a = _c(amt)
    return F.when(a.isNotNull(), F.lit(0.8) + F.least(F.lit(0.2), a / F.lit(10000.0)))


def alert_id(transaction_id: str | Column = "transaction_id", model: str | Column = "model") -> Column:
    """Deterministic id: MD5 of ``transaction_id:model``, laid out 8-4-4-4-12.

    A replayed batch therefore produces the same ids and adds no alerts.
    """
    h = F.md5(F.concat(_c(transaction_id), F.lit(":"), _c(model)))
    return F.when(h.isNotNull(), F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    ))


def hash_bucket_100(key: str | Column = "trans_num") -> Column:
    """First 8 hex digits of the MD5 of the key, as an unsigned number, modulo 100."""
    return F.conv(F.substring(F.md5(_c(key)), 1, 8), 16, 10).cast("bigint") % F.lit(100)


def split_label(key: str | Column = "trans_num", train_percent: int = 80) -> Column:
    """``train`` when the hash bucket is below ``train_percent``, else ``test``.

    Independent of partitioning, so every engine and rerun gives the same split.
    """
    return F.when(hash_bucket_100(key) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def trim_blanks(col: str | Column) -> Column:
    """Strip leading and trailing spaces and tabs; an empty result becomes null."""
    t = F.btrim(_c(col), F.lit(" \t"))
    return F.when(t != "", t)


def double_text(col: str | Column) -> Column:
    """A double as plain decimal text in its shortest round-trip digits.

    Spark prints large and tiny doubles in scientific form (``1.0E7``); this
    rewrites them positionally (``10000000.0``). NaN and infinities keep
    Spark's spelling.
    """
    s = _c(col).cast("string")
    m = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, m, 1)
    frac = F.regexp_extract(s, m, 3)
    exp = F.regexp_extract(s, m, 4).cast("int")
    digits = F.concat(F.regexp_extract(s, m, 2), F.when(frac == "0", F.lit("")).otherwise(frac))
    n = F.length(digits)
    big = F.when(
        n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    ).otherwise(F.concat(F.left(digits, exp + 1), F.lit("."), F.right(digits, n - exp - 1)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    return F.when(s.rlike(m), F.concat(sign, F.when(exp >= 0, big).otherwise(small))).otherwise(s)


def gaussian_density_factor() -> float:
    return math.sqrt(2.0 * math.pi)


# Calendar fields of an instant in UTC, computed from epoch arithmetic and
# dates (which carry no zone), so they do not depend on the session time zone.


def utc_date(ts: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    return (F.pmod(F.unix_seconds(_c(ts)), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_trunc(ts: str | Column, unit: str) -> Column:
    """Start of the UTC hour, day or month holding ``ts``, as a timestamp."""
    secs = F.unix_seconds(_c(ts))
    if unit == "hour":
        return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
    if unit == "day":
        return F.timestamp_seconds(secs - F.pmod(secs, F.lit(86400)))
    if unit == "month":
        return F.timestamp_seconds(
            F.unix_date(F.trunc(utc_date(ts), "month")).cast("bigint") * F.lit(86400)
        )
    raise ValueError(f"unit must be hour, day or month, not {unit!r}")
