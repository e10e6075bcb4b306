"""Similarity sketches built from Spark's own hash functions, so they run inside generated code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# MinHash banding: BANDS bands of ROWS hashes each. A pair with Jaccard similarity J shares at least one band
# with probability 1 - (1 - J**ROWS)**BANDS: 0.99 at J = 0.8 and 0.27 at J = 0.5.
ROWS = 5
BANDS = 12


def minhash(values: Column, seed: int) -> Column:
    """The smallest 64-bit hash of the array's members under hash function number `seed`."""
    return F.array_min(F.transform(values, lambda v: F.xxhash64(v, F.lit(seed))))


def band_keys(values: Column, rows: int = ROWS, bands: int = BANDS) -> Column:
    """Array of (band, key) structs: each band's key hashes its `rows` MinHash values."""
    return F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[minhash(values, b * rows + r) for r in range(rows)]).alias("key"))
        for b in range(bands)])


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two arrays of distinct values."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_pairs(items: DataFrame, group: Sequence[str], id_col: str, set_col: str, threshold: float,
                  rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """Pairs of items of one group whose sets have Jaccard similarity >= `threshold`.

    Equal sets are compared as one, however many items have them. Candidates share a MinHash band key (found by an
    equi-join, not by comparing every pair); each candidate is then checked exactly, so no listed pair is below the
    threshold. Pairs of sets are turned into pairs of items last. Output: group, `<id>_a` < `<id>_b` (ids are compared
    as values, structs field by field), `jaccard`.
    """
    group = list(group)
    own = F.array_sort(set_col)
    # Two 64-bit hashes name a set.
    members = items.select(*group, F.col(id_col).alias("_id"), own.alias("_set"),
                           F.struct(F.xxhash64(own).alias("a"), F.xxhash64(F.lit(1), own).alias("b")).alias("_name"))
    sets = members.drop("_id").dropDuplicates([*group, "_name"])
    keyed = sets.select(*group, "_name", F.explode(band_keys(F.col("_set"), rows, bands)).alias("_band"))

    def side(table: DataFrame, end: str, **columns: str) -> DataFrame:
        return table.select(*group, F.col("_name").alias(f"name_{end}"), *[F.col(c).alias(n) for n, c in columns.items()])

    candidates = (side(keyed, "a", band="_band").join(side(keyed, "b", band="_band"), [*group, "band"])
                  .where("name_a < name_b").select(*group, "name_a", "name_b").distinct())
    scored = (candidates.join(side(sets, "a", set_a="_set"), [*group, "name_a"])
              .join(side(sets, "b", set_b="_set"), [*group, "name_b"])
              .select(*group, "name_a", "name_b", jaccard(F.col("set_a"), F.col("set_b")).alias("jaccard"))
              .where(F.col("jaccard") >= threshold))
    same = side(sets, "a", name_b="_name").withColumn("jaccard", F.lit(1.0))
    one, other = F.col("_one"), F.col("_other")
    return (scored.unionByName(same)
            .join(side(members, "a", _one="_id"), [*group, "name_a"])
            .join(side(members, "b", _other="_id"), [*group, "name_b"])
            .where("name_a <> name_b or _one < _other")
            .select(*group, F.least(one, other).alias(f"{id_col}_a"), F.greatest(one, other).alias(f"{id_col}_b"),
                    "jaccard"))
