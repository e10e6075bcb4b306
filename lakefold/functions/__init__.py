"""Column expressions shared by the jobs; all are built-in Spark functions, so they stay inside code generation."""

from lakefold.functions.ids import versioned_id

__all__ = ["versioned_id"]
