"""Expected-result SQL (DuckDB dialect) for the genomic-range queries."""

from lakefold.plans.features_sql import sql_set
from lakefold.plans.reports_sql import CURRENT_CTE

OVERLAPPING_GENES_SQL = f"""
WITH {CURRENT_CTE}
SELECT a.database_name, a.seq_region_id, a.gene_id AS gene_a, b.gene_id AS gene_b,
       least(a.seq_region_end, b.seq_region_end) - greatest(a.seq_region_start, b.seq_region_start) + 1 AS overlap
FROM cur a JOIN cur b
  ON a.database_name = b.database_name AND a.seq_region_id = b.seq_region_id
 AND a.seq_region_strand = b.seq_region_strand AND a.gene_id < b.gene_id
 AND greatest(a.seq_region_start, b.seq_region_start) <= least(a.seq_region_end, b.seq_region_end)
WHERE a.seq_region_start <= a.seq_region_end AND b.seq_region_start <= b.seq_region_end
"""

GENE_LOCI_MERGE_SQL = f"""
WITH t AS (SELECT DISTINCT database_name, transcript_id, gene_id, seq_region_id, seq_region_strand,
                           seq_region_start, seq_region_end FROM transcript),
o AS (SELECT *, CASE WHEN max(seq_region_end) OVER w1 IS NULL
                       OR seq_region_start - max(seq_region_end) OVER w1 > 0 THEN 1 ELSE 0 END AS opens
      FROM t WINDOW w1 AS (PARTITION BY database_name, seq_region_id, seq_region_strand
                           ORDER BY seq_region_start, seq_region_end, transcript_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, sum(opens) OVER (PARTITION BY database_name, seq_region_id, seq_region_strand
                                 ORDER BY seq_region_start, seq_region_end, transcript_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o)
SELECT database_name, seq_region_id, seq_region_strand AS strand, min(seq_region_start) AS locus_start,
       max(seq_region_end) AS locus_end, count(DISTINCT transcript_id) AS transcripts,
       coalesce(list_sort(list(DISTINCT gene_id) FILTER (WHERE gene_id IS NOT NULL)), []::BIGINT[]) AS gene_ids
FROM r GROUP BY database_name, seq_region_id, seq_region_strand, run
"""

GENE_CLUSTERS_BY_GAP_SQL = f"""
WITH {CURRENT_CTE},
o AS (SELECT *, CASE WHEN max(seq_region_end) OVER w1 IS NULL
                       OR seq_region_start - max(seq_region_end) OVER w1 > 10000 THEN 1 ELSE 0 END AS opens
      FROM cur WINDOW w1 AS (PARTITION BY database_name, seq_region_id
                             ORDER BY seq_region_start, seq_region_end, gene_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, sum(opens) OVER (PARTITION BY database_name, seq_region_id
                                 ORDER BY seq_region_start, seq_region_end, gene_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o)
SELECT database_name, seq_region_id, min(seq_region_start) AS cluster_start, max(seq_region_end) AS cluster_end,
       count(*) AS genes, {sql_set('biotype')} AS biotypes
FROM r GROUP BY database_name, seq_region_id, run HAVING count(*) >= 2
"""
