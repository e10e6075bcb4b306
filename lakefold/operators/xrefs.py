"""External references: ontology-term links and display xrefs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# The external database whose labels are ontology terms, and its look-alikes that must not be mistaken for it.
TERM_DB = "GO"
TERM_LOOKALIKE_DBS = ("go", "GO_subset")


def xrefs_in_dbs(xref: DataFrame, external_db: DataFrame, db_names: Sequence[str]) -> DataFrame:
    """`(database_name, xref_id, display_label, db_name)` of xrefs whose external database is one of `db_names`.

    The external-database side is joined as given: a `Lake` hands out that shared vocabulary already marked for
    broadcast once a row count has proved it small.
    """
    dbs = external_db.where(F.col("db_name").isin(list(db_names))).select("external_db_id", "db_name")
    return (xref.select("database_name", "xref_id", "external_db_id", "display_label")
            .join(dbs, "external_db_id").drop("external_db_id"))


def term_links(object_xref: DataFrame, xref: DataFrame, external_db: DataFrame,
               feature_type: str | None = "Transcript", db_names: Sequence[str] = (TERM_DB,)) -> DataFrame:
    """`(database_name, feature_type, feature_id, display_label, db_name)`, one row per matching link row.

    Links are matched to xrefs of the same database by xref_id. Repeated link rows stay, so callers can count
    them. The join key is skewed (one common term holds a large share of links); adaptive execution splits the
    hot partition.
    """
    links = object_xref.select("database_name", "feature_type", "feature_id", "xref_id")
    if feature_type is not None:
        links = links.where(F.col("feature_type") == feature_type)
    terms = xrefs_in_dbs(xref, external_db, db_names)
    return (links.join(terms, ["database_name", "xref_id"])
            .select("database_name", "feature_type", "feature_id", "display_label", "db_name"))
