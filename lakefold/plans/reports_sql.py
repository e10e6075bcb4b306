"""Expected-result SQL (DuckDB dialect, one view per lake table) for the current gene table and the reports."""

from lakefold.plans.features_sql import TERM_LINKS_CTE

_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "modified_date", "version", "description", "stable_id", "biotype", "seq_region_id", "seq_region_start",
    "seq_region_end", "seq_region_strand", "source", "display_xref_id", "canonical_transcript_id", "created_date"])

CURRENT_CTE = f"""cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY database_name, gene_id ORDER BY {_ORDER}) AS rn FROM gene)
  WHERE rn = 1)"""

DSCOPE_CTE = """dscope AS (
  SELECT DISTINCT s.database_name, s.seq_region_id, s.name AS region_name, m.meta_value AS species
  FROM seq_region s JOIN meta m ON m.database_name = s.database_name AND m.species_id = s.species_id
   AND m.meta_key = 'species.production_name')"""

SCOPED_CUR_CTE = f"""{CURRENT_CTE}, {DSCOPE_CTE},
scur AS (SELECT c.*, d.species, d.region_name FROM cur c
         JOIN dscope d ON d.database_name = c.database_name AND d.seq_region_id = c.seq_region_id)"""

SCOPED_GENE_IDS_CTE = """sgenes AS (
  SELECT DISTINCT d.species, g.database_name, g.gene_id FROM gene g
  JOIN dscope d ON d.database_name = g.database_name AND d.seq_region_id = g.seq_region_id)"""

GENE_FACTS_CTE = f"""{TERM_LINKS_CTE},
gfacts AS (SELECT t.database_name, t.gene_id, t.transcript_id, l.display_label AS term
           FROM transcript t JOIN links l ON l.database_name = t.database_name AND l.transcript_id = t.transcript_id
           WHERE t.gene_id IS NOT NULL)"""

GENE_CURRENT_SNAPSHOT_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"

SPECIES_SUMMARY_SQL = f"""
WITH {DSCOPE_CTE}, {GENE_FACTS_CTE},
base AS (SELECT DISTINCT meta_value AS species, database_name FROM meta WHERE meta_key = 'species.production_name'),
g AS (SELECT d.species, g.database_name, g.gene_id, g.biotype FROM gene g
      JOIN dscope d ON d.database_name = g.database_name AND d.seq_region_id = g.seq_region_id),
gc AS (SELECT species, database_name, count(DISTINCT gene_id) AS genes,
              count(DISTINCT gene_id) FILTER (WHERE biotype = 'protein_coding') AS coding_genes FROM g GROUP BY ALL),
t AS (SELECT DISTINCT d.species, t.database_name, t.transcript_id FROM transcript t
      JOIN dscope d ON d.database_name = t.database_name AND d.seq_region_id = t.seq_region_id),
tc AS (SELECT species, database_name, count(*) AS transcripts FROM t GROUP BY ALL),
lc AS (SELECT t.species, t.database_name, count(DISTINCT tl.translation_id) AS translations
       FROM translation tl JOIN t ON t.database_name = tl.database_name AND t.transcript_id = tl.transcript_id
       GROUP BY ALL),
oc AS (SELECT g.species, g.database_name, count(DISTINCT g.gene_id) AS genes_with_go FROM g
       WHERE EXISTS (SELECT 1 FROM gfacts f WHERE f.database_name = g.database_name AND f.gene_id = g.gene_id)
       GROUP BY ALL)
SELECT b.species, b.database_name, coalesce(genes, 0) AS genes, coalesce(coding_genes, 0) AS coding_genes,
       coalesce(transcripts, 0) AS transcripts, coalesce(translations, 0) AS translations,
       coalesce(genes_with_go, 0) AS genes_with_go
FROM base b LEFT JOIN gc USING (species, database_name) LEFT JOIN tc USING (species, database_name)
LEFT JOIN lc USING (species, database_name) LEFT JOIN oc USING (species, database_name)
"""

BIOTYPE_COUNTS_SQL = f"""
WITH {SCOPED_CUR_CTE}
SELECT species, 'gene' AS feature_type, biotype, count(DISTINCT (database_name, gene_id)) AS features
FROM scur GROUP BY ALL
UNION ALL
SELECT d.species, 'transcript', t.biotype, count(DISTINCT (t.database_name, t.transcript_id))
FROM transcript t JOIN dscope d ON d.database_name = t.database_name AND d.seq_region_id = t.seq_region_id
GROUP BY ALL
"""

GENE_LENGTH_STATS_SQL = f"""
WITH {SCOPED_CUR_CTE}, l AS (SELECT *, seq_region_end - seq_region_start + 1 AS length FROM scur)
SELECT species, biotype, count(*) AS genes, min(length) AS min_length, max(length) AS max_length,
       avg(length) AS mean_length, quantile_disc(length, 0.5)::BIGINT AS median_length
FROM l GROUP BY ALL
"""

TRANSCRIPTS_PER_GENE_SQL = f"""
WITH {DSCOPE_CTE}, {SCOPED_GENE_IDS_CTE},
n AS (SELECT database_name, gene_id, count(DISTINCT transcript_id) AS n FROM transcript
      WHERE gene_id IS NOT NULL GROUP BY ALL)
SELECT species, coalesce(n.n, 0)::BIGINT AS n, count(*) AS genes
FROM sgenes LEFT JOIN n USING (database_name, gene_id) GROUP BY ALL
"""

GO_TERM_GENE_COUNTS_SQL = f"""
WITH {DSCOPE_CTE}, {SCOPED_GENE_IDS_CTE}, {GENE_FACTS_CTE}
SELECT s.species, f.term, count(DISTINCT (f.database_name, f.gene_id)) AS genes,
       count(DISTINCT (f.database_name, f.transcript_id)) AS transcripts
FROM gfacts f JOIN sgenes s USING (database_name, gene_id) GROUP BY ALL
"""

TOP_GO_TERMS_PER_SPECIES_SQL = f"""
WITH c AS ({GO_TERM_GENE_COUNTS_SQL}),
r AS (SELECT species, row_number() OVER (PARTITION BY species ORDER BY genes DESC, term ASC)::INTEGER AS rank,
             term, genes FROM c)
SELECT * FROM r WHERE rank <= 10
"""

MANE_COVERAGE_SQL = f"""
WITH {SCOPED_CUR_CTE},
coding AS (SELECT * FROM scur WHERE biotype = 'protein_coding'),
mt AS (SELECT DISTINCT a.database_name, a.transcript_id FROM transcript_attrib a
       JOIN attrib_type t USING (attrib_type_id) WHERE t.code = 'MANE_Select'),
mg AS (SELECT DISTINCT t.database_name, t.gene_id, t.transcript_id FROM transcript t JOIN mt USING (database_name, transcript_id)),
f AS (SELECT c.species,
             EXISTS (SELECT 1 FROM mg WHERE mg.database_name = c.database_name AND mg.gene_id = c.gene_id) AS has_mane,
             EXISTS (SELECT 1 FROM mg WHERE mg.database_name = c.database_name AND mg.gene_id = c.gene_id
                     AND mg.transcript_id = c.canonical_transcript_id) AS canon
      FROM coding c),
s AS (SELECT species, count(*) AS coding_genes, count(*) FILTER (WHERE has_mane) AS with_mane,
             count(*) FILTER (WHERE canon) AS canonical_is_mane FROM f GROUP BY ALL),
sp AS (SELECT DISTINCT meta_value AS species FROM meta WHERE meta_key = 'species.production_name')
SELECT sp.species, coalesce(coding_genes, 0) AS coding_genes, coalesce(with_mane, 0) AS with_mane,
       coalesce(canonical_is_mane, 0) AS canonical_is_mane,
       CASE WHEN coalesce(coding_genes, 0) > 0 THEN with_mane / coding_genes ELSE 0.0 END AS share
FROM sp LEFT JOIN s USING (species)
"""

GC_CONTENT_BY_BIOTYPE_SQL = rf"""
WITH {SCOPED_CUR_CTE},
v AS (SELECT DISTINCT a.database_name, a.gene_id, TRY_CAST(regexp_replace(a.value, '^\s+|\s+$', '', 'g') AS DOUBLE) AS gc
      FROM gene_attrib a JOIN attrib_type t USING (attrib_type_id)
      WHERE t.code = 'GeneGC' AND regexp_full_match(regexp_replace(a.value, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?')),
pg AS (SELECT database_name, gene_id, avg(gc) AS gc FROM v WHERE gc BETWEEN 0 AND 100 GROUP BY ALL)
SELECT species, biotype, count(*) AS genes, avg(gc) AS mean_gc, min(gc) AS min_gc, max(gc) AS max_gc
FROM scur JOIN pg USING (database_name, gene_id) GROUP BY ALL
"""

REGION_GENE_DENSITY_SQL = f"""
WITH {SCOPED_CUR_CTE},
b AS (SELECT species, database_name, region_name, gene_id, biotype,
             unnest(range(greatest((seq_region_start - 1) // 1000000, 0), (seq_region_end - 1) // 1000000 + 1)) AS bin
      FROM scur WHERE seq_region_start <= seq_region_end AND seq_region_end >= 1)
SELECT species, database_name, region_name, bin::BIGINT AS bin, count(DISTINCT gene_id) AS genes,
       count(DISTINCT gene_id) FILTER (WHERE biotype = 'protein_coding') AS coding_genes
FROM b GROUP BY ALL
"""

XREF_DB_COVERAGE_SQL = f"""
WITH {DSCOPE_CTE}, {SCOPED_GENE_IDS_CTE},
tx AS (SELECT database_name, transcript_id, gene_id FROM transcript WHERE gene_id IS NOT NULL),
fm AS (SELECT database_name, 'Gene' AS feature_type, gene_id AS feature_id, gene_id FROM gene
       UNION SELECT database_name, 'Transcript', transcript_id, gene_id FROM tx
       UNION SELECT tl.database_name, 'Translation', tl.translation_id, tx.gene_id FROM translation tl
             JOIN tx ON tx.database_name = tl.database_name AND tx.transcript_id = tl.transcript_id),
l AS (SELECT DISTINCT fm.database_name, fm.gene_id, e.db_name
      FROM object_xref o
      JOIN fm ON fm.database_name = o.database_name AND fm.feature_type = o.feature_type AND fm.feature_id = o.feature_id
      JOIN xref x ON x.database_name = o.database_name AND x.xref_id = o.xref_id
      LEFT JOIN external_db e ON e.external_db_id = x.external_db_id),
tot AS (SELECT species, count(*) AS n FROM sgenes GROUP BY ALL)
SELECT s.species, l.db_name, count(*) AS genes, count(*) / any_value(tot.n) AS share
FROM l JOIN sgenes s USING (database_name, gene_id) JOIN tot ON tot.species = s.species
GROUP BY ALL
"""

_GENE_COLUMNS = ["stable_id", "version", "biotype", "seq_region_id", "seq_region_start", "seq_region_end",
                 "seq_region_strand", "source", "description", "display_xref_id", "canonical_transcript_id",
                 "created_date", "modified_date"]

_CHANGED = ",\n                 ".join(f"CASE WHEN d.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in _GENE_COLUMNS)

SUPERSEDED_GENE_ROWS_SQL = f"""
WITH {CURRENT_CTE},
d AS (SELECT DISTINCT * FROM gene),
p AS (SELECT d.database_name, d.gene_id, d.modified_date, c.modified_date AS current_modified_date,
             list_sort(list_filter([{_CHANGED}], lambda x: x IS NOT NULL)) AS changed
      FROM d JOIN cur c USING (database_name, gene_id))
SELECT * FROM p WHERE len(changed) > 0
"""
