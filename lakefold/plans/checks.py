"""Load-quality checks over the lake: orphans, dangling references, repeated rows, rule violations and parses.

Each check is an anti-join or an aggregation keyed by database, so it runs in a few shuffles whatever the size of
the lake, and lists or counts problems rather than fixing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.operators.scope import distinct_region_scope, production_names
from lakefold.operators.sets import sorted_set
from lakefold.session import scratch_path
from lakefold.sinks.staging import stage
from lakefold.sources.lake import Lake

# Tables that grow with the number of databases and genes, checked for exact repeated rows.
GROWING_TABLES = ("meta", "seq_region", "gene", "transcript", "translation", "xref", "external_synonym",
                  "object_xref", "gene_attrib", "transcript_attrib")

_BLANKS = r"^\s+|\s+$"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, _BLANKS, "")


def canonical_transcript_orphans(spark: SparkSession, lake_root: str) -> DataFrame:
    """Scoped genes that the gene export drops because their canonical transcript is null or absent."""
    lake = Lake(spark, lake_root)
    scope = lake.small(distinct_region_scope(lake.seq_region, lake.meta, lake.memo)
                       .select("database_name", "seq_region_id", "species"))
    genes = (lake.gene.select("database_name", "gene_id", "canonical_transcript_id", "seq_region_id")
             .join(scope, ["database_name", "seq_region_id"]).drop("seq_region_id"))
    known = lake.transcript.select("database_name", F.col("transcript_id").alias("canonical_transcript_id"))
    missing = (genes.where(F.col("canonical_transcript_id").isNotNull())
               .join(known, ["database_name", "canonical_transcript_id"], "left_anti")
               .withColumn("reason", F.lit("missing")))
    null = genes.where(F.col("canonical_transcript_id").isNull()).withColumn("reason", F.lit("null"))
    return (null.unionByName(missing)
            .select("database_name", "gene_id", "canonical_transcript_id", "species", "reason").distinct())


def orphan_transcripts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Transcripts whose gene_id is null or names no gene of the same database."""
    lake = Lake(spark, lake_root)
    tx = lake.transcript.select("database_name", "transcript_id", "gene_id")
    missing = (tx.where(F.col("gene_id").isNotNull())
               .join(lake.gene.select("database_name", "gene_id"), ["database_name", "gene_id"], "left_anti")
               .withColumn("reason", F.lit("missing")))
    null = tx.where(F.col("gene_id").isNull()).withColumn("reason", F.lit("null"))
    return null.unionByName(missing).distinct()


def orphan_translations(spark: SparkSession, lake_root: str) -> DataFrame:
    """Translations whose transcript_id names no transcript of the same database."""
    lake = Lake(spark, lake_root)
    return (lake.translation.select("database_name", "translation_id", "transcript_id")
            .join(lake.transcript.select("database_name", "transcript_id"), ["database_name", "transcript_id"],
                  "left_anti")
            .select("database_name", "translation_id", "transcript_id").distinct())


def unscoped_features(spark: SparkSession, lake_root: str) -> DataFrame:
    """Genes and transcripts on a missing region or on a region whose species has no production name."""
    lake = Lake(spark, lake_root)
    regions = lake.seq_region.select("database_name", "seq_region_id", "species_id", F.lit(True).alias("has_region"))
    named = production_names(lake.meta).select("database_name", "species_id", F.lit(True).alias("named")).distinct()
    regions = lake.small(regions.join(lake.small(named), ["database_name", "species_id"], "left"))
    parts = []
    for feature_type, id_col in (("gene", "gene_id"), ("transcript", "transcript_id")):
        rows = (lake.table(feature_type).select("database_name", "seq_region_id", F.col(id_col).alias("id"))
                .join(regions, ["database_name", "seq_region_id"], "left")
                .where(F.col("named").isNull()))
        parts.append(rows.groupBy("database_name", "species_id")
                     .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))
                     .withColumn("feature_type", F.lit(feature_type)))
    return parts[0].unionByName(parts[1]).select("database_name", "species_id", "feature_type", "rows",
                                                 "distinct_ids")


def production_name_conflicts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Production names owned by several (database, species id) pairs or loaded more than once for one."""
    lake = Lake(spark, lake_root)
    names = production_names(lake.meta)
    return (names.groupBy("species")
            .agg(F.countDistinct(F.struct("database_name", "species_id")).alias("owners"), F.count(F.lit(1)).alias("rows"),
                 sorted_set(F.col("database_name")).alias("databases"))
            .where((F.col("owners") > 1) | (F.col("rows") > F.col("owners"))))


def _dangling(refs: DataFrame, targets: DataFrame, keys: list[str], value_cols: list[str], name: str) -> DataFrame:
    missing = refs.join(targets, keys, "left_anti")
    return (missing.groupBy("database_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(*value_cols).alias("distinct_values"))
            .withColumn("reference", F.lit(name)))


def dangling_references(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per database and reference kind, the rows whose non-null reference points to no row."""
    lake = Lake(spark, lake_root)
    xrefs = lake.xref.select("database_name", "xref_id")
    parts = [
        _dangling(lake.gene.where(F.col("display_xref_id").isNotNull())
                  .select("database_name", F.col("display_xref_id").alias("xref_id")),
                  xrefs, ["database_name", "xref_id"], ["xref_id"], "gene.display_xref_id"),
        _dangling(lake.transcript.where(F.col("display_xref_id").isNotNull())
                  .select("database_name", F.col("display_xref_id").alias("xref_id")),
                  xrefs, ["database_name", "xref_id"], ["xref_id"], "transcript.display_xref_id"),
        _dangling(lake.xref.where(F.col("external_db_id").isNotNull()).select("database_name", "external_db_id"),
                  lake.external_db.select("external_db_id"), ["external_db_id"], ["external_db_id"],
                  "xref.external_db_id"),
        _dangling(lake.object_xref.select("database_name", "xref_id"), xrefs, ["database_name", "xref_id"],
                  ["xref_id"], "object_xref.xref_id"),
    ]
    features = (lake.gene.select("database_name", F.lit("Gene").alias("feature_type"),
                                 F.col("gene_id").alias("feature_id"))
                .unionByName(lake.transcript.select("database_name", F.lit("Transcript").alias("feature_type"),
                                                    F.col("transcript_id").alias("feature_id")))
                .unionByName(lake.translation.select("database_name", F.lit("Translation").alias("feature_type"),
                                                     F.col("translation_id").alias("feature_id"))))
    parts.append(_dangling(lake.object_xref.select("database_name", "feature_type", "feature_id"), features,
                           ["database_name", "feature_type", "feature_id"], ["feature_type", "feature_id"],
                           "object_xref.feature_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("database_name", "reference", "rows", "distinct_values")


def repeated_row_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows, distinct rows and surplus copies per growing table and database."""
    lake = Lake(spark, lake_root)
    parts = []
    for name in GROWING_TABLES:
        df = lake.table(name)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(copies.groupBy("database_name")
                     .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "database_name", "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("surplus"))


def transcript_gene_consistency(spark: SparkSession, lake_root: str) -> DataFrame:
    """Transcripts on another region or strand than a row of their gene, or sticking out of its span."""
    lake = Lake(spark, lake_root)
    t = lake.transcript.select("database_name", "transcript_id", "gene_id", "seq_region_id",
                               "seq_region_start", "seq_region_end", "seq_region_strand")
    g = lake.gene.select("database_name", "gene_id", F.col("seq_region_id").alias("g_region"),
                         F.col("seq_region_start").alias("g_start"), F.col("seq_region_end").alias("g_end"),
                         F.col("seq_region_strand").alias("g_strand"))
    # Repeated rows only repeat pairs, and the result is made distinct once at the end.
    pairs = t.join(g, ["database_name", "gene_id"])
    problems = F.array(
        F.when(F.col("seq_region_id") != F.col("g_region"), F.lit("region")),
        F.when(F.col("seq_region_strand") != F.col("g_strand"), F.lit("strand")),
        F.when((F.col("seq_region_id") == F.col("g_region"))
               & ((F.col("seq_region_start") < F.col("g_start")) | (F.col("seq_region_end") > F.col("g_end"))),
               F.lit("span")),
    )
    return (pairs.select("database_name", "transcript_id", "gene_id", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()).distinct())


GENE_RULES = ("no_stable_id", "bad_span", "bad_strand", "no_region", "past_region_end", "modified_before_created")


def gene_rule_breaks(lake: Lake) -> DataFrame:
    """Every gene row with `reasons`: the sorted names of the rules it breaks ([] for a valid row)."""
    regions = lake.seq_region.select("database_name", "seq_region_id", F.col("length").alias("_region_length"),
                                     F.lit(True).alias("_has_region"))
    rows = lake.gene.join(lake.small(regions), ["database_name", "seq_region_id"], "left")
    checks = [
        ("no_stable_id", F.col("stable_id").isNull() | (strip_blanks(F.col("stable_id")) == "")),
        ("bad_span", (F.col("seq_region_start") < 1) | (F.col("seq_region_start") > F.col("seq_region_end"))),
        ("bad_strand", ~F.col("seq_region_strand").isin(1, -1)),
        ("no_region", F.col("_has_region").isNull()),
        ("past_region_end", F.col("seq_region_end") > F.col("_region_length")),
        ("modified_before_created", F.col("modified_date") < F.col("created_date")),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])))
    return rows.withColumn("reasons", reasons).select(*lake.gene.columns, "reasons")


def split_valid_genes(spark: SparkSession, lake_root: str, out_root: str) -> tuple[str, str]:
    """Write valid gene rows unchanged to `<out_root>/gene_valid` and the others with reasons to
    `<out_root>/gene_quarantine`, from one checkpointed pass so no row lands in both or neither."""
    lake = Lake(spark, lake_root)
    judged = stage(gene_rule_breaks(lake), "gene-rules")
    valid, quarantine = f"{out_root}/gene_valid", f"{out_root}/gene_quarantine"
    judged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(valid)
    judged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine)
    return valid, quarantine


def gene_validation_quarantine(spark: SparkSession, lake_root: str, out_root: str | None = None) -> DataFrame:
    """Quarantined gene rows with their reasons, after writing the valid and quarantined tables."""
    out_root = out_root or scratch_path(spark, "validation")
    _, quarantine = split_valid_genes(spark, lake_root, out_root)
    return spark.read.parquet(quarantine).select("database_name", "gene_id", "reasons")


def gc_values(lake: Lake) -> DataFrame:
    """Distinct GeneGC attribute values with their parse: `gc` (double or null) and `status`."""
    types = lake.attrib_type.where(F.col("code") == "GeneGC").select("attrib_type_id")
    rows = lake.gene_attrib.join(types, "attrib_type_id").select("database_name", "gene_id", "value").distinct()
    plain = r"^[0-9]+(\.[0-9]+)?$"
    stripped = strip_blanks(F.col("value"))
    number = stripped.try_cast("double")
    valid = stripped.rlike(plain) & (number >= 0) & (number <= 100)
    status = (F.when(valid & (F.col("value") == stripped), "ok").when(valid, "trimmed").otherwise("invalid"))
    return rows.select("database_name", "gene_id", "value", F.when(valid, number).alias("gc"),
                       status.alias("status"))


def gc_content_parse_check(spark: SparkSession, lake_root: str) -> DataFrame:
    """GeneGC attribute text parsed as a percentage, with 'ok', 'trimmed' or 'invalid'."""
    return gc_values(Lake(spark, lake_root))


def attribute_code_usage(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per database, feature type and attribute type: rows, features, distinct values and empty values."""
    lake = Lake(spark, lake_root)
    rows = (lake.gene_attrib.select("database_name", F.lit("gene").alias("feature_type"),
                                    F.col("gene_id").alias("id"), "attrib_type_id", "value")
            .unionByName(lake.transcript_attrib.select("database_name", F.lit("transcript").alias("feature_type"),
                                                       F.col("transcript_id").alias("id"), "attrib_type_id",
                                                       "value")))
    usage = (rows.groupBy("database_name", "feature_type", "attrib_type_id")
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("features"),
                  F.countDistinct("value").alias("values"),
                  F.count(F.when(F.col("value") == "", 1)).alias("empty_values")))
    codes = lake.attrib_type.select("attrib_type_id", "code")
    return (usage.join(codes, "attrib_type_id", "left")
            .select("database_name", "feature_type", "attrib_type_id", "code", "rows", "features", "values",
                    "empty_values"))


def mirna_coordinate_check(spark: SparkSession, lake_root: str) -> DataFrame:
    """miRNA attribute 'a-b' coordinates parsed and checked against the length of their transcript."""
    lake = Lake(spark, lake_root)
    types = lake.attrib_type.where(F.col("code") == "miRNA").select("attrib_type_id")
    rows = (lake.transcript_attrib.join(types, "attrib_type_id")
            .select("database_name", "transcript_id", "value").distinct())
    pattern = r"^([0-9]+)-([0-9]+)$"
    a = F.regexp_extract("value", pattern, 1).try_cast("bigint")
    b = F.regexp_extract("value", pattern, 2).try_cast("bigint")
    parsed = rows.withColumn("_a", F.when(F.col("value").rlike(pattern), a)).withColumn(
        "_b", F.when(F.col("value").rlike(pattern), b))
    ok = F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_a") >= 1) & (F.col("_a") <= F.col("_b"))
    lengths = (lake.transcript.select("database_name", "transcript_id",
                                      (F.col("seq_region_end") - F.col("seq_region_start") + 1).alias("length"))
               .distinct())
    joined = parsed.join(lengths, ["database_name", "transcript_id"], "left")
    status = (F.when(~ok, "unparsed").when(F.col("length").isNull(), "no_transcript")
              .when(F.col("_b") > F.col("length"), "outside").otherwise("ok"))
    return joined.select("database_name", "transcript_id", "value", F.when(ok, F.col("_a")).alias("mirna_start"),
                         F.when(ok, F.col("_b")).alias("mirna_end"), status.alias("status"))


def canonical_transcript_mismatch(spark: SparkSession, lake_root: str) -> DataFrame:
    """Genes whose canonical transcript exists but belongs to another gene or to none.

    The gene export joins the canonical transcript by id alone, so such a gene is exported with another gene's
    transcript name. One row per distinct (database_name, gene_id, canonical_transcript_id, transcript_gene_id).
    """
    lake = Lake(spark, lake_root)
    genes = lake.gene.where(F.col("canonical_transcript_id").isNotNull()).select(
        "database_name", "gene_id", "canonical_transcript_id")
    owners = lake.transcript.select("database_name", F.col("transcript_id").alias("canonical_transcript_id"),
                                    F.col("gene_id").alias("transcript_gene_id"))
    return (genes.join(owners, ["database_name", "canonical_transcript_id"])
            .where(~F.col("transcript_gene_id").eqNullSafe(F.col("gene_id")))
            .select("database_name", "gene_id", "canonical_transcript_id", "transcript_gene_id").distinct())
