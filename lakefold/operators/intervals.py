"""Interval operators on closed ranges [start, end] along sequence regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefold.sinks.staging import stage

# Width of the bins that turn a range-overlap join into an equi-join; ranges longer than a bin span several.
OVERLAP_BIN = 100_000


def overlap_pairs(ranges: DataFrame, group: Sequence[str], id_col: str, start: str, end: str,
                  bin_size: int = OVERLAP_BIN) -> DataFrame:
    """All pairs of ranges in one group whose closed ranges intersect, with `overlap` = shared positions.

    Each range is copied into every bin it touches and pairs are found by an equi-join on (group, bin), so work
    grows with the ranges near each other rather than with all pairs of a region. A pair is kept only in the bin
    holding the start of its intersection, so it is reported once. Output: group columns, `<id>_a` < `<id>_b`,
    overlap. Empty ranges (start > end) overlap nothing.
    """
    group = list(group)
    valid = ranges.where(F.col(start) <= F.col(end)).select(
        *group, F.col(id_col).alias("_id"), F.col(start).alias("_s"), F.col(end).alias("_e"))
    binned = valid.withColumn("_bin", F.explode(F.sequence(F.floor(F.col("_s") / bin_size).cast("bigint"),
                                                           F.floor(F.col("_e") / bin_size).cast("bigint"))))
    a = binned.select(*group, "_bin", F.col("_id").alias("a"), F.col("_s").alias("sa"), F.col("_e").alias("ea"))
    b = binned.select(*group, "_bin", F.col("_id").alias("b"), F.col("_s").alias("sb"), F.col("_e").alias("eb"))
    first = F.greatest("sa", "sb")
    pairs = (a.join(b, [*group, "_bin"])
             .where((F.col("a") < F.col("b")) & (first <= F.least("ea", "eb"))
                    & (F.floor(first / bin_size) == F.col("_bin"))))
    return pairs.select(*group, F.col("a").alias(f"{id_col}_a"), F.col("b").alias(f"{id_col}_b"),
                        (F.least("ea", "eb") - first + 1).alias("overlap"))


def best_overlaps(ranges: DataFrame, others: DataFrame, group: Sequence[str], key: Sequence[str], name: str, start: str,
                  end: str, bin_size: int = OVERLAP_BIN) -> DataFrame:
    """For each `key` of `ranges`, the `name` in `others` whose closed range shares the most positions with one of the
    key's ranges in the same group, the smallest name on a tie: the key, `name` and `overlap`.

    Ranges meet in the bins they touch, as in `overlap_pairs`. Only the best pair of each key is kept while the pairs are
    made, so they are never stored or shuffled. Keys without any overlap are absent.
    """
    group, key = list(group), list(key)

    def binned(df: DataFrame, columns: Sequence[str], tag: str) -> DataFrame:
        at = lambda c: F.floor(F.col(c) / bin_size).cast("bigint")
        return df.where(F.col(start) <= F.col(end)).select(
            *columns, F.col(start).alias(f"_s{tag}"), F.col(end).alias(f"_e{tag}"),
            F.explode(F.sequence(at(start), at(end))).alias("_bin"))

    own = binned(ranges, dict.fromkeys([*key, *group]), "a")
    met = own.join(binned(others, [*group, F.col(name).alias("_name")], "b"), [*group, "_bin"])
    shared = F.least("_ea", "_eb") - F.greatest("_sa", "_sb") + 1
    return (met.where(shared > 0).groupBy(*key).agg(F.min(F.struct((-shared).alias("less"), "_name")).alias("_best"))
            .select(*key, F.col("_best._name").alias(name), (-F.col("_best.less")).alias("overlap")))


def sweep_groups(ranges: DataFrame, group: Sequence[str], start: str, end: str, max_gap: int,
                 tie_break: Sequence[str] = (), slices: int | None = None) -> DataFrame:
    """Number runs of ranges along each group: sorted by start, a range opens a new run when its start lies
    more than `max_gap` positions after the greatest end seen before it in the group.

    `max_gap` 0 merges overlapping ranges only (touching ranges stay apart). Adds `_run`, numbered from 1 per
    group. The ranges are range-partitioned by (group, start, tie_break) into `slices` ordered slices, so one
    very large group spreads over several tasks. Each slice computes its prefix maxima and run counts locally;
    what earlier slices of the same group contribute is carried in from a small table of per-slice summaries.
    """
    group = list(group)
    order = [start, *tie_break]
    spark = ranges.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Slice bounds come from a sample, so the slice of a row is fixed once by staging the sliced table; every
    # later use, and any recomputation after a lost executor, then sees the same slices.
    sliced = stage(ranges.repartitionByRange(n, *group, *order).withColumn("_slice", F.spark_partition_id()),
                   "sweep-slices")
    inside = Window.partitionBy("_slice", *group).orderBy(*order)
    earlier_rows = inside.rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local_prev", F.max(end).over(earlier_rows))

    across = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends_in = (sliced.groupBy("_slice", *group).agg(F.max(end).alias("_top"))
               .withColumn("_carry_end", F.max("_top").over(across)).drop("_top"))
    with_prev = local.join(ends_in, ["_slice", *group]).withColumn(
        "_prev", F.greatest("_local_prev", "_carry_end"))
    opens = F.when(F.col("_prev").isNull() | (F.col(start) - F.col("_prev") > max_gap), 1).otherwise(0)
    flagged = with_prev.withColumn("_opens", opens)

    runs_in = (flagged.groupBy("_slice", *group).agg(F.sum("_opens").alias("_n"))
               .withColumn("_carry_runs", F.sum("_n").over(across)).drop("_n"))
    local_runs = F.sum("_opens").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (flagged.withColumn("_local_runs", local_runs)
            .join(runs_in, ["_slice", *group])
            .withColumn("_run", F.col("_local_runs") + F.coalesce("_carry_runs", F.lit(0)))
            .drop("_slice", "_local_prev", "_carry_end", "_prev", "_opens", "_local_runs", "_carry_runs"))


def number_rows(df: DataFrame, order: Sequence, slices: int | None = None) -> DataFrame:
    """Add `_position`, the 1-based rank of each row in the total `order` (which must not tie).

    Rows are range-partitioned into ordered slices and staged; each slice numbers its own rows and adds the row
    counts of the slices before it, taken from a table with one row per slice. No task holds more than a slice.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = stage(df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()), "row-slices")
    counts = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).drop("_n")
    local = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    return (sliced.withColumn("_local", local).join(F.broadcast(before), "_slice")
            .withColumn("_position", (F.col("_before") + F.col("_local")).cast("bigint"))
            .drop("_slice", "_local", "_before"))
