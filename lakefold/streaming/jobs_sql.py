"""Expected-result SQL (DuckDB dialect) for the final state of the streaming jobs over the whole tables."""

from lakefold.plans.exports_sql import GENOME_EXPORT_SQL
from lakefold.plans.features_sql import GENE_ATTRIBUTE_SETS_SQL, TRANSCRIPT_GO_TERMS_SQL
from lakefold.plans.reports_sql import GENE_CURRENT_SNAPSHOT_SQL

STREAMING_TRANSCRIPT_GO_SETS_SQL = TRANSCRIPT_GO_TERMS_SQL
STREAMING_GENE_ATTRIBUTE_SETS_SQL = GENE_ATTRIBUTE_SETS_SQL
STREAMING_GENE_UPSERT_SQL = GENE_CURRENT_SNAPSHOT_SQL
STREAMING_SPECIES_EXPORT_SQL = GENOME_EXPORT_SQL

STREAMING_DAILY_GENE_CHANGES_SQL = """
SELECT CAST(modified_date AS DATE) AS day, database_name, biotype, count(*) AS changes,
       count(DISTINCT gene_id) AS genes
FROM gene GROUP BY ALL
"""

STREAMING_LINK_COUNTS_SQL = """
SELECT o.database_name, o.feature_type, e.db_name, count(*) AS links, count(DISTINCT o.xref_id) AS xrefs
FROM object_xref o
LEFT JOIN xref x ON x.database_name = o.database_name AND x.xref_id = o.xref_id
LEFT JOIN external_db e ON e.external_db_id = x.external_db_id
GROUP BY ALL
"""
