"""Fold lookups into sets of values per key and attach them to main rows.

A set is stored as a sorted array of distinct, non-null values and is never null: a key without values gets an
empty array. Values compare exactly, so case and blanks are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def sorted_set(values: Column) -> Column:
    """Aggregate expression: the sorted distinct non-null values of a column."""
    return F.array_sort(F.collect_set(values))


def drop_null_rows(lookup: DataFrame) -> DataFrame:
    """Drop a lookup row when any of its columns is null (or NaN), the key included."""
    return lookup.na.drop("any")


def fold_sets(lookup: DataFrame, keys: Sequence[str], value_columns: Sequence[str] | None = None) -> DataFrame:
    """Group a lookup by `keys` and collect each other column's values into its own set.

    A row holding any null is discarded whole first, so none of its values reach a set. Several value columns give
    several independent sets, never a set of tuples.
    """
    keys = list(keys)
    values = list(value_columns) if value_columns is not None else [c for c in lookup.columns if c not in keys]
    clean = drop_null_rows(lookup.select(*keys, *values))
    return clean.groupBy(*keys).agg(*[sorted_set(F.col(c)).alias(c) for c in values])


def fold_by_kind(facts: DataFrame, keys: Sequence[str], kinds: Mapping[str, str],
                 kind_col: str = "kind", value_col: str = "value") -> DataFrame:
    """Fold long `(keys, kind, value)` rows into one set column per kind, in a single aggregation.

    `kinds` maps a kind to its output column. Several lookups of the same key thus share one shuffle instead of
    one each. Null values are skipped, and a key present with only nulls still gets a row of empty sets.
    """
    # One set of (kind, value) pairs per key travels through the shuffle instead of a mostly empty set for each kind.
    names = list(kinds)
    number = F.array_position(F.array(*[F.lit(k) for k in names]), F.col(kind_col)).cast("int")
    pair = F.when((number > 0) & F.col(value_col).isNotNull(), F.struct(number.alias("kind"), F.col(value_col).alias("value")))
    folded = facts.groupBy(*keys).agg(sorted_set(pair).alias("_pairs"))
    return folded.select(*keys, *[_values_of("_pairs", i + 1).alias(kinds[k]) for i, k in enumerate(names)])


def _values_of(pairs: str, number: int) -> Column:
    return F.transform(F.filter(pairs, lambda p: p["kind"] == number), lambda p: p["value"])


def fill_empty_sets(df: DataFrame, set_columns: Sequence[str]) -> DataFrame:
    """Replace a null set by an empty array of the same element type."""
    out = df
    for c in set_columns:
        dtype = df.schema[c].dataType
        empty = F.array().cast(dtype) if isinstance(dtype, ArrayType) else F.array()
        out = out.withColumn(c, F.coalesce(F.col(c), empty))
    return out


def attach_sets(main: DataFrame, folded: Sequence[DataFrame] | DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join folded lookups to every main row by `keys`; unmatched rows get empty sets.

    The main row count never changes because each folded lookup is unique by its keys. Main columns keep their
    order and nulls, and the set columns follow in the order given.
    """
    if isinstance(folded, DataFrame):
        folded = [folded]
    keys = list(keys)
    out = main
    set_cols: list[str] = []
    for lookup in folded:
        cols = [c for c in lookup.columns if c not in keys]
        clash = [c for c in cols if c in out.columns]
        if clash:
            raise ValueError(f"set column {clash[0]!r} already exists in the main table")
        out = out.join(lookup, keys, "left")
        set_cols += cols
    return fill_empty_sets(out, set_cols).select(*main.columns, *set_cols)
