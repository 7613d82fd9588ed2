"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salted_join(big: DataFrame, per_key: DataFrame, keys, how: str, spread_by, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``big`` with a table of at most one row per key, balanced under hot keys.

    Each row of ``big`` gets a salt from a hash of ``spread_by`` (deterministic, so a retried task
    sees the same salts); ``per_key`` is repeated once per salt. Rows of one hot key are then
    spread over ``salts`` join tasks instead of one. ``how`` is ``left_semi`` or ``left_anti``
    (only the keys of ``per_key`` are used), or ``inner`` / ``left`` (its columns are added).
    """
    if how not in ("left_semi", "left_anti", "inner", "left"):
        raise ValueError(f"salted_join does not support {how!r}")
    keys = list(keys)
    spread = [spread_by] if isinstance(spread_by, str) else list(spread_by)
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    side = per_key.select(*keys).distinct() if how in ("left_semi", "left_anti") else per_key
    replicated = side.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(replicated, keys + ["_salt"], how).drop("_salt")
