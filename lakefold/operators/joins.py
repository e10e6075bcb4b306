"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be sent whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, memo: dict | None = None) -> DataFrame:
    """Mark `df` for a broadcast join only after counting that it holds at most `max_rows` rows.

    The count stops after `max_rows + 1` rows, so checking a large side costs little. Beyond the bound the side is
    returned as it is and Spark plans a shuffle join, which adaptive execution may still turn into a broadcast
    from measured sizes. `memo` (one per job) remembers the answer for plans already checked.
    """
    key = (df.semanticHash(), max_rows)
    if memo is not None and key in memo:
        small = memo[key]
    else:
        small = df.limit(max_rows + 1).count() <= max_rows
        if memo is not None:
            memo[key] = small
    return F.broadcast(df) if small else df


def referenced_rows(features: DataFrame, target: DataFrame, keys: Sequence[str], reference: str) -> DataFrame:
    """`(keys, <reference>_rows)`: the rows of `target` that each feature refers to, for `follow_reference`.

    `target` is keyed by `(database_name, reference)`. Only ids and the target's columns are shuffled here, so that wide
    feature rows need no shuffle by the reference. Rows of one feature may hold different references.
    """
    ids = features.select(*keys, reference).where(F.col(reference).isNotNull()).distinct()
    found = F.struct(*[c for c in target.columns if c != "database_name"])
    return (ids.join(target, ["database_name", reference]).groupBy(*keys)
            .agg(F.collect_list(found).alias(f"{reference}_rows")))


def follow_reference(rows: DataFrame, reference: str, required: bool = False) -> DataFrame:
    """Put the columns of the target row that `reference` names in place of it and of `<reference>_rows`.

    The result is that of a left join to the target, or of an inner join if the target is `required`.
    """
    own = F.transform(F.filter(f"{reference}_rows", lambda x: x[reference] == F.col(reference)),
                      lambda x: x.dropFields(reference))
    rest = [c for c in rows.columns if c not in (reference, f"{reference}_rows")]
    return rows.select(*rest, F.inline(own) if required else F.inline_outer(own))
