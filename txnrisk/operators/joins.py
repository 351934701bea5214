"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    buckets: int = 16,
    spread_by: Sequence[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys`` with each key split into ``buckets`` parts.

    Rows of ``big`` get a salt from a hash of ``spread_by`` (or of the keys
    when empty); every row of ``small`` is repeated once per salt value. A
    key that holds a third of ``big`` is then spread over ``buckets`` tasks,
    at the cost of ``buckets`` copies of ``small``, which should be the
    aggregated, smaller side. ``how`` is ``inner`` or ``left_semi``.
    """
    spread = [F.col(c) for c in (spread_by or keys)]
    b = big.withColumn(SALT, F.pmod(F.xxhash64(*spread), F.lit(buckets)).cast("int"))
    s = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    if null_safe:
        cond = [b[k].eqNullSafe(s[k]) for k in keys] + [b[SALT] == s[SALT]]
        joined = b.join(s, cond, how)
        if how == "left_semi":
            return joined.drop(SALT)
        return joined.drop(s[SALT]).drop(b[SALT]).drop(*[s[k] for k in keys])
    return b.join(s, [*keys, SALT], how).drop(SALT)
