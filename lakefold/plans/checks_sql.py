"""Expected-result SQL (DuckDB dialect, one view per lake table) for the load-quality checks in `checks`."""

from lakefold.plans.features_sql import sql_set

_DISTINCT_SCOPE = """dscope AS (
  SELECT DISTINCT s.database_name, s.seq_region_id, m.meta_value AS species
  FROM seq_region s JOIN meta m ON m.database_name = s.database_name AND m.species_id = s.species_id
   AND m.meta_key = 'species.production_name')"""

CANONICAL_TRANSCRIPT_ORPHANS_SQL = f"""
WITH {_DISTINCT_SCOPE}
SELECT DISTINCT g.database_name, g.gene_id, g.canonical_transcript_id, d.species,
       CASE WHEN g.canonical_transcript_id IS NULL THEN 'null' ELSE 'missing' END AS reason
FROM gene g JOIN dscope d ON d.database_name = g.database_name AND d.seq_region_id = g.seq_region_id
WHERE g.canonical_transcript_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM transcript t WHERE t.database_name = g.database_name
                  AND t.transcript_id = g.canonical_transcript_id)
"""

ORPHAN_TRANSCRIPTS_SQL = """
SELECT DISTINCT t.database_name, t.transcript_id, t.gene_id,
       CASE WHEN t.gene_id IS NULL THEN 'null' ELSE 'missing' END AS reason
FROM transcript t
WHERE t.gene_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM gene g WHERE g.database_name = t.database_name AND g.gene_id = t.gene_id)
"""

ORPHAN_TRANSLATIONS_SQL = """
SELECT DISTINCT tl.database_name, tl.translation_id, tl.transcript_id
FROM translation tl
WHERE NOT EXISTS (SELECT 1 FROM transcript t WHERE t.database_name = tl.database_name
                  AND t.transcript_id = tl.transcript_id)
"""

UNSCOPED_FEATURES_SQL = """
WITH named AS (SELECT DISTINCT database_name, species_id FROM meta WHERE meta_key = 'species.production_name'),
f AS (SELECT database_name, seq_region_id, 'gene' AS feature_type, gene_id AS id FROM gene
      UNION ALL SELECT database_name, seq_region_id, 'transcript', transcript_id FROM transcript),
r AS (SELECT f.*, s.species_id, s.seq_region_id IS NOT NULL AS has_region, n.species_id IS NOT NULL AS is_named
      FROM f LEFT JOIN seq_region s ON s.database_name = f.database_name AND s.seq_region_id = f.seq_region_id
      LEFT JOIN named n ON n.database_name = s.database_name AND n.species_id = s.species_id)
SELECT database_name, species_id, feature_type, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM r WHERE NOT is_named GROUP BY ALL
"""

PRODUCTION_NAME_CONFLICTS_SQL = f"""
SELECT meta_value AS species, count(DISTINCT (database_name, species_id)) AS owners, count(*) AS rows,
       {sql_set('database_name')} AS databases
FROM meta WHERE meta_key = 'species.production_name'
GROUP BY ALL
HAVING count(DISTINCT (database_name, species_id)) > 1 OR count(*) > count(DISTINCT (database_name, species_id))
"""

DANGLING_REFERENCES_SQL = """
WITH d AS (
  SELECT database_name, 'gene.display_xref_id' AS reference, display_xref_id::VARCHAR AS v FROM gene g
  WHERE display_xref_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM xref x WHERE x.database_name = g.database_name AND x.xref_id = g.display_xref_id)
  UNION ALL
  SELECT database_name, 'transcript.display_xref_id', display_xref_id::VARCHAR FROM transcript t
  WHERE display_xref_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM xref x WHERE x.database_name = t.database_name AND x.xref_id = t.display_xref_id)
  UNION ALL
  SELECT database_name, 'xref.external_db_id', external_db_id::VARCHAR FROM xref x
  WHERE external_db_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM external_db e WHERE e.external_db_id = x.external_db_id)
  UNION ALL
  SELECT database_name, 'object_xref.xref_id', xref_id::VARCHAR FROM object_xref o
  WHERE NOT EXISTS (SELECT 1 FROM xref x WHERE x.database_name = o.database_name AND x.xref_id = o.xref_id)
  UNION ALL
  SELECT database_name, 'object_xref.feature_id', feature_type || ':' || feature_id::VARCHAR FROM object_xref o
  WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT database_name, 'Gene' AS ft, gene_id AS id FROM gene
                   UNION ALL SELECT database_name, 'Transcript', transcript_id FROM transcript
                   UNION ALL SELECT database_name, 'Translation', translation_id FROM translation) f
    WHERE f.database_name = o.database_name AND f.ft = o.feature_type AND f.id = o.feature_id))
SELECT database_name, reference, count(*) AS rows, count(DISTINCT v) AS distinct_values FROM d GROUP BY ALL
"""

_GROWING = ("meta", "seq_region", "gene", "transcript", "translation", "xref", "external_synonym", "object_xref",
            "gene_attrib", "transcript_attrib")

REPEATED_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, database_name, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS surplus
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY database_name""" for t in _GROWING)

TRANSCRIPT_GENE_CONSISTENCY_SQL = """
WITH p AS (SELECT t.database_name, t.transcript_id, t.gene_id, t.seq_region_id AS tr, g.seq_region_id AS gr,
                  t.seq_region_strand AS ts, g.seq_region_strand AS gs, t.seq_region_start AS t0,
                  t.seq_region_end AS t1, g.seq_region_start AS g0, g.seq_region_end AS g1
           FROM transcript t JOIN gene g ON g.database_name = t.database_name AND g.gene_id = t.gene_id)
SELECT DISTINCT database_name, transcript_id, gene_id, 'region' AS problem FROM p WHERE tr <> gr
UNION SELECT DISTINCT database_name, transcript_id, gene_id, 'strand' FROM p WHERE ts <> gs
UNION SELECT DISTINCT database_name, transcript_id, gene_id, 'span' FROM p WHERE tr = gr AND (t0 < g0 OR t1 > g1)
"""

GENE_VALIDATION_QUARANTINE_SQL = r"""
WITH j AS (
  SELECT g.database_name, g.gene_id, list_sort(list_filter([
      CASE WHEN g.stable_id IS NULL OR regexp_replace(g.stable_id, '^\s+|\s+$', '', 'g') = '' THEN 'no_stable_id' END,
      CASE WHEN g.seq_region_start < 1 OR g.seq_region_start > g.seq_region_end THEN 'bad_span' END,
      CASE WHEN g.seq_region_strand NOT IN (1, -1) THEN 'bad_strand' END,
      CASE WHEN s.seq_region_id IS NULL THEN 'no_region' END,
      CASE WHEN g.seq_region_end > s.length THEN 'past_region_end' END,
      CASE WHEN g.modified_date < g.created_date THEN 'modified_before_created' END], lambda x: x IS NOT NULL)) AS reasons
  FROM gene g LEFT JOIN seq_region s ON s.database_name = g.database_name AND s.seq_region_id = g.seq_region_id)
SELECT * FROM j WHERE len(reasons) > 0
"""

GC_CONTENT_PARSE_CHECK_SQL = r"""
WITH v AS (SELECT DISTINCT a.database_name, a.gene_id, a.value FROM gene_attrib a
           JOIN attrib_type t USING (attrib_type_id) WHERE t.code = 'GeneGC'),
p AS (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS s FROM v),
q AS (SELECT *, regexp_full_match(s, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(s AS DOUBLE) BETWEEN 0 AND 100 AS ok FROM p)
SELECT database_name, gene_id, value, CASE WHEN ok THEN TRY_CAST(s AS DOUBLE) END AS gc,
       CASE WHEN ok AND s = value THEN 'ok' WHEN ok THEN 'trimmed' ELSE 'invalid' END AS status
FROM q
"""

ATTRIBUTE_CODE_USAGE_SQL = """
WITH r AS (SELECT database_name, 'gene' AS feature_type, gene_id AS id, attrib_type_id, value FROM gene_attrib
           UNION ALL SELECT database_name, 'transcript', transcript_id, attrib_type_id, value FROM transcript_attrib)
SELECT r.database_name, r.feature_type, r.attrib_type_id, t.code, count(*) AS rows, count(DISTINCT r.id) AS features,
       count(DISTINCT r.value) AS "values", count(*) FILTER (WHERE r.value = '') AS empty_values
FROM r LEFT JOIN attrib_type t USING (attrib_type_id)
GROUP BY ALL
"""

MIRNA_COORDINATE_CHECK_SQL = r"""
WITH v AS (SELECT DISTINCT a.database_name, a.transcript_id, a.value FROM transcript_attrib a
           JOIN attrib_type t USING (attrib_type_id) WHERE t.code = 'miRNA'),
p AS (SELECT *, CASE WHEN regexp_full_match(value, '[0-9]+-[0-9]+')
                     THEN TRY_CAST(split_part(value, '-', 1) AS BIGINT) END AS a,
                CASE WHEN regexp_full_match(value, '[0-9]+-[0-9]+')
                     THEN TRY_CAST(split_part(value, '-', 2) AS BIGINT) END AS b FROM v),
q AS (SELECT *, coalesce(a IS NOT NULL AND b IS NOT NULL AND a >= 1 AND a <= b, FALSE) AS ok FROM p),
l AS (SELECT DISTINCT database_name, transcript_id, seq_region_end - seq_region_start + 1 AS length FROM transcript)
SELECT q.database_name, q.transcript_id, q.value, CASE WHEN ok THEN a END AS mirna_start,
       CASE WHEN ok THEN b END AS mirna_end,
       CASE WHEN NOT ok THEN 'unparsed' WHEN l.length IS NULL THEN 'no_transcript'
            WHEN b > l.length THEN 'outside' ELSE 'ok' END AS status
FROM q LEFT JOIN l USING (database_name, transcript_id)
"""

CANONICAL_TRANSCRIPT_MISMATCH_SQL = """
SELECT DISTINCT g.database_name, g.gene_id, g.canonical_transcript_id, t.gene_id AS transcript_gene_id
FROM gene g JOIN transcript t ON t.database_name = g.database_name AND t.transcript_id = g.canonical_transcript_id
WHERE t.gene_id IS DISTINCT FROM g.gene_id
"""
