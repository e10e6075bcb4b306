"""The annotation lake: one Parquet table per relation, every row tagged with its database_name.

Integer ids are local to a database, so every join in this library carries database_name as well. Readers select
only the columns a job needs, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakefold.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from lakefold.session import checkpoint_root

CORE_TABLES = (
    "meta", "seq_region", "gene", "transcript", "translation", "xref", "external_db", "external_synonym",
    "object_xref", "attrib_type", "gene_attrib", "transcript_attrib",
)


# Vocabularies shared by all databases; they carry no database_name.
SHARED_TABLES = ("external_db", "attrib_type")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lake table by name from the folder `root`."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class Lake:
    """Lazy access to the core tables of one lake folder; a table is read on first use.

    `overrides` replaces a table by any DataFrame with the same columns, which is how a job is pointed at a
    filtered or corrected copy of a table without writing it first.
    """

    spark: SparkSession
    root: str
    overrides: dict = field(default_factory=dict)
    _cache: dict = field(default_factory=dict, repr=False)
    memo: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        # Jobs over a lake checkpoint and write intermediate tables; make sure the session names a folder for them.
        checkpoint_root(self.spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in CORE_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """A table by name. A shared vocabulary comes marked for broadcast once a row count has proved it small,
        and the mark carries over to any filter or projection of it."""
        if name in self.overrides:
            return self.overrides[name]
        if name in SHARED_TABLES and name not in self._cache:
            self._prove_shared_tables()
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def _prove_shared_tables(self) -> None:
        """Count every shared vocabulary in one job (each count stops past the broadcast bound) and cache each
        table, marked for broadcast when it is within the bound."""
        from pyspark.sql import functions as F

        tables = {name: read_table(self.spark, self.root, name) for name in SHARED_TABLES
                  if name not in self.overrides}
        if not tables:
            return
        limited = [df.limit(BROADCAST_MAX_ROWS + 1).select(F.lit(name).alias("table")) for name, df in tables.items()]
        union = limited[0]
        for part in limited[1:]:
            union = union.unionByName(part)
        counts = {r["table"]: r["n"] for r in union.groupBy("table").agg(F.count(F.lit(1)).alias("n")).collect()}
        for name, df in tables.items():
            small = counts.get(name, 0) <= BROADCAST_MAX_ROWS
            self.memo[(df.semanticHash(), BROADCAST_MAX_ROWS)] = small
            self._cache[name] = F.broadcast(df) if small else df

    def with_tables(self, **tables: DataFrame) -> "Lake":
        """A copy of this lake with some tables replaced."""
        return Lake(self.spark, self.root, {**self.overrides, **tables})

    def restricted(self, databases: list[str]) -> "Lake":
        """This lake limited to some databases. Shared vocabularies stay whole; on a lake partitioned by
        database_name the filter prunes whole folders from every scan."""
        from pyspark.sql import functions as F

        tables = {name: self.table(name).where(F.col("database_name").isin(list(databases)))
                  for name in CORE_TABLES if name not in SHARED_TABLES}
        return Lake(self.spark, self.root, {**self.overrides, **tables})

    def small(self, df: DataFrame) -> DataFrame:
        """`df` marked for broadcast when a row count proves it small; checked once per plan and lake."""
        return broadcast_if_small(df, memo=self.memo)
