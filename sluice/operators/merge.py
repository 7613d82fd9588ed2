"""Merges and set-based table changes on plain Parquet tables.

Plain Parquet tables do not support MERGE, UPDATE or DELETE, so each function returns the new
table contents; the caller writes them to a new location and switches to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.dedup import latest_per_key


def merge_upsert(target: DataFrame, stage: DataFrame, keys, version: str | None = None,
                 stage_order: list[Column] | None = None) -> DataFrame:
    """Upsert ``stage`` into ``target`` by ``keys`` and return the merged table.

    A key on one side keeps that row. A key on both sides takes the whole stage row, unless
    ``version`` is given and the stage version is older than the target's (null is older than any
    value; ties, null ties included, go to the stage). Duplicate stage keys are first reduced with
    ``stage_order`` (newest first). Both sides are unioned and reduced with one keyed window, so the
    plan has a single shuffle and the merge is idempotent: merging the same stage twice equals once.
    """
    cols = target.columns
    stage = stage.select(*cols)
    if stage_order is not None:
        stage = latest_per_key(stage, keys, stage_order)
    both = target.withColumn("_side", F.lit(0)).unionByName(stage.withColumn("_side", F.lit(1)))
    # A null key never equals anything, so such rows match nothing and are kept as they are.
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    order = ([F.col(version).desc_nulls_last()] if version else []) + [F.col("_side").desc()]
    merged = latest_per_key(both.filter(~null_key), keys, order)
    return merged.unionByName(both.filter(null_key)).select(*cols)


def merge_insert_only(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """``MERGE ... WHEN NOT MATCHED THEN INSERT``: source rows whose key is absent from the target are
    appended (all of them, duplicates included); matched rows change nothing."""
    new = source.join(target.select(*keys).distinct(), on=list(keys), how="left_anti")
    return target.unionByName(new.select(*target.columns))


def new_rows(incoming: DataFrame, target: DataFrame, keys) -> DataFrame:
    """Incoming rows whose key is not yet in the target (an anti-join, so null keys behave like
    ``NOT EXISTS`` rather than ``NOT IN``); duplicates within the batch stay."""
    return incoming.join(target.select(*keys).distinct(), on=list(keys), how="left_anti")


def prune_history(history: DataFrame, current: DataFrame, keys) -> DataFrame:
    """History rows whose key does not occur in the current table."""
    return history.join(current.select(*keys).distinct(), on=list(keys), how="left_anti")


def reconcile_deletes(target_keys: DataFrame, snapshot_keys: DataFrame, keys) -> DataFrame:
    """Flag each target key absent from a later key-only snapshot (``is_deleted``)."""
    seen = snapshot_keys.select(*keys).distinct().withColumn("_seen", F.lit(True))
    return (
        target_keys.select(*keys).distinct()
        .join(seen, on=list(keys), how="left")
        .select(*keys, F.col("_seen").isNull().alias("is_deleted"))
    )


def update_where(df: DataFrame, cond: Column, assignments: dict) -> DataFrame:
    """Conditional column update; a null condition changes nothing."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def rebuild_window(target: DataFrame, fresh: DataFrame, col: str, start, end) -> DataFrame:
    """Replace the target rows whose ``col`` lies in [start, end] with the fresh rows of that range."""
    inside = F.col(col).between(start, end)
    keep = target.filter(~inside | F.col(col).isNull())
    return keep.unionByName(fresh.filter(inside).select(*target.columns))


def merge_bucketed(target: DataFrame, stage: DataFrame, key: str, version: str) -> DataFrame:
    """Versioned upsert of a one-row-per-key ``stage`` into a target stored bucketed by ``key``.

    A full outer join on the key: the target side is read bucket by bucket with no shuffle, and
    only the stage is shuffled to the target's buckets. Per key the stage row wins unless its
    version is older than the target's (null is older than any value; ties go to the stage), and
    the whole row is taken from the winning side.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    s = stage.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    joined = t.join(s, F.col(f"t_{key}") == F.col(f"s_{key}"), "full_outer")
    sv, tv = F.col(f"s_{version}"), F.col(f"t_{version}")
    stage_older = (sv.isNull() & tv.isNotNull()) | F.coalesce(sv < tv, F.lit(False))
    take_stage = F.col(f"s_{key}").isNotNull() & (F.col(f"t_{key}").isNull() | ~stage_older)
    return joined.select(*[F.when(take_stage, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in cols])
