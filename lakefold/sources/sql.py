"""User SQL over the lake: text or a `.sql` file, with named (`:name`) or positional (`?`) parameters."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakefold.sources.lake import CORE_TABLES, Lake

#: Quoted text and comments, in which a marker has no meaning, or the marker of the species.
SPECIES_MARKER = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(:production_name\b)""", re.S)


def resolve_sql(text: str) -> str:
    """SQL text, read from the file when `text` is a single-line path ending in `.sql`."""
    stripped = text.strip()
    if stripped.endswith(".sql") and "\n" not in stripped:
        with open(stripped) as f:
            return f.read()
    return text


def register_lake_views(lake: Lake) -> None:
    """Expose the lake tables to SQL under their own names."""
    for name in CORE_TABLES:
        lake.table(name).createOrReplaceTempView(name)


def sql_query(spark: SparkSession, sql: str, params: Mapping | Sequence | None = None) -> DataFrame:
    """Run a SELECT with bound values; a dict binds `:name` markers and a list or tuple binds `?` markers.

    Values are bound by Spark, never pasted into the text. An empty result is an empty DataFrame, not an error.
    """
    if params is None:
        return spark.sql(resolve_sql(sql))
    if isinstance(params, Mapping):
        return spark.sql(resolve_sql(sql), args=dict(params))
    return spark.sql(resolve_sql(sql), args=list(params))
