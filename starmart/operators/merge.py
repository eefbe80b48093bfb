"""Upsert a staged table into a target table (a type 1 merge).

Matched keys take the listed update columns from the stage (nulls included); the
other columns keep the target's values.  New keys are inserted whole; target rows
without a staged row stay; nothing is deleted.  The merge is one full outer join on
the key, so both sides shuffle once and no side has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTION = "_action"
INSERT, UPDATE, SAME, KEEP = "insert", "update", "same", "keep"


def upsert(target: DataFrame, stage: DataFrame, key: str, update_columns: list[str] | tuple[str, ...],
           columns: list[str] | None = None) -> DataFrame:
    """Merge ``stage`` into ``target`` by ``key``.

    Returns the merged rows with an extra ``_action`` column: ``insert`` for a new
    key, ``update`` for a matched key whose values changed, ``same`` for a matched key
    left as it was, ``keep`` for a target row that was not staged.  ``stage`` must be
    unique on ``key``.
    """
    columns = columns or target.columns
    update_columns = [c for c in update_columns if c in columns]
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in columns], F.lit(True).alias("t__present"))
    s = stage.select(*[F.col(c).alias(f"s__{c}") for c in columns], F.lit(True).alias("s__present"))
    joined = t.join(s, F.col(f"t__{key}") == F.col(f"s__{key}"), "full_outer")
    in_t = F.col("t__present").isNotNull()
    in_s = F.col("s__present").isNotNull()
    out = []
    for c in columns:
        tc, sc = F.col(f"t__{c}"), F.col(f"s__{c}")
        if c == key:
            out.append(F.coalesce(tc, sc).alias(c))
        elif c in update_columns:
            out.append(F.when(in_s, sc).otherwise(tc).alias(c))
        else:
            out.append(F.when(in_t, tc).otherwise(sc).alias(c))
    changed = F.lit(False)
    for c in update_columns:
        changed = changed | ~F.col(f"t__{c}").eqNullSafe(F.col(f"s__{c}"))
    action = (
        F.when(~in_t, F.lit(INSERT))
        .when(~in_s, F.lit(KEEP))
        .when(changed, F.lit(UPDATE))
        .otherwise(F.lit(SAME))
    )
    return joined.select(*out, action.alias(ACTION))
