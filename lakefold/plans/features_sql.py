"""Expected-result SQL (DuckDB dialect, one view per lake table) stating what the lookup jobs in `features` return.

The test suite runs each statement over the same Parquet tables and compares rows with the Spark job.
"""


def sql_set(value: str, where: str = "TRUE") -> str:
    """Sorted distinct non-null values as a list, [] when there are none."""
    return f"coalesce(list_sort(list(DISTINCT {value}) FILTER (WHERE ({where}) AND {value} IS NOT NULL)), []::VARCHAR[])"


def sql_versioned(prefix: str = "") -> str:
    return (f"CASE WHEN {prefix}version IS NULL THEN {prefix}stable_id "
            f"ELSE {prefix}stable_id || '.' || CAST({prefix}version AS VARCHAR) END")


SCOPE_CTE = """scope AS (
  SELECT s.database_name, s.seq_region_id, s.name AS region_name, s.species_id, m.meta_value AS species
  FROM seq_region s JOIN meta m
    ON m.database_name = s.database_name AND m.species_id = s.species_id
   AND m.meta_key = 'species.production_name')"""

TERM_LINKS_CTE = """go_xref AS (
  SELECT x.database_name, x.xref_id, x.display_label
  FROM xref x JOIN external_db e USING (external_db_id) WHERE e.db_name = 'GO'),
links AS (
  SELECT o.database_name, o.feature_id AS transcript_id, g.display_label
  FROM object_xref o JOIN go_xref g ON g.database_name = o.database_name AND g.xref_id = o.xref_id
  WHERE o.feature_type = 'Transcript')"""

REGION_SPECIES_SCOPE_SQL = f"WITH {SCOPE_CTE} SELECT * FROM scope"

GENE_TRANSCRIPT_IDS_SQL = f"""
WITH tx AS (SELECT database_name, gene_id, transcript_id, {sql_versioned()} AS vid
            FROM transcript WHERE gene_id IS NOT NULL),
tl AS (SELECT database_name, transcript_id, {sql_versioned()} AS vid FROM translation),
a AS (SELECT database_name, gene_id, {sql_set('vid')} AS transcript_stable_ids FROM tx GROUP BY ALL),
b AS (SELECT tx.database_name, tx.gene_id, {sql_set('tl.vid')} AS s
      FROM tx JOIN tl USING (database_name, transcript_id) GROUP BY ALL)
SELECT a.database_name, a.gene_id, a.transcript_stable_ids,
       coalesce(b.s, []::VARCHAR[]) AS translation_stable_ids
FROM a LEFT JOIN b USING (database_name, gene_id)
"""

GENE_GO_TERMS_SQL = f"""
WITH {TERM_LINKS_CTE}
SELECT t.database_name, t.gene_id, {sql_set('l.display_label')} AS go_terms,
       count(DISTINCT t.transcript_id) AS n_transcripts_with_terms
FROM transcript t JOIN links l ON l.database_name = t.database_name AND l.transcript_id = t.transcript_id
WHERE t.gene_id IS NOT NULL
GROUP BY ALL
"""

TRANSCRIPT_GO_TERMS_SQL = f"""
WITH {TERM_LINKS_CTE}
SELECT database_name, transcript_id, {sql_set('display_label')} AS go_terms, count(*) AS n_links
FROM links GROUP BY ALL
"""

FEATURE_TERM_SETS_SQL = f"""
WITH l AS (
  SELECT o.database_name, o.feature_type, o.feature_id, x.display_label, e.db_name
  FROM object_xref o
  JOIN xref x ON x.database_name = o.database_name AND x.xref_id = o.xref_id
  JOIN external_db e ON e.external_db_id = x.external_db_id
  WHERE e.db_name IN ('GO', 'go', 'GO_subset'))
SELECT database_name, feature_type, feature_id,
       {sql_set('display_label', "db_name = 'GO'")} AS go_terms,
       {sql_set('display_label', "db_name <> 'GO'")} AS look_alike_terms
FROM l GROUP BY ALL
HAVING count(*) FILTER (WHERE db_name = 'GO') > 0
"""


def _attribute_sets_sql(table: str, id_col: str, codes: dict) -> str:
    quoted = ", ".join(f"'{c}'" for c in codes)
    sets = ",\n       ".join(sql_set("value", f"code = '{c}'") + f" AS {out}" for c, out in codes.items())
    return f"""
SELECT a.database_name, a.{id_col},
       {sets}
FROM {table} a JOIN attrib_type t USING (attrib_type_id)
WHERE t.code IN ({quoted})
GROUP BY ALL
"""


GENE_ATTRIBUTE_SETS_SQL = _attribute_sets_sql(
    "gene_attrib", "gene_id",
    {"GeneGC": "GC_content", "havana_cv": "havana_cv", "proj_parent_g": "proj_parent_gene", "name": "alternative_name"})

TRANSCRIPT_ATTRIBUTE_SETS_SQL = _attribute_sets_sql(
    "transcript_attrib", "transcript_id",
    {"miRNA": "miRNA_coordinates", "Frameshift": "frameshift", "ncRNA": "ncRNA", "MANE_Select": "MANE_select",
     "MANE_Plus_Clinical": "MANE_plus_clinical"})

GENE_SYNONYMS_SQL = f"""
SELECT g.database_name, g.gene_id, {sql_set('s.synonym')} AS synonym
FROM gene g JOIN external_synonym s ON s.database_name = g.database_name AND s.xref_id = g.display_xref_id
GROUP BY ALL
"""

VERSIONED_STABLE_IDS_SQL = f"""
WITH f AS (
  SELECT DISTINCT database_name, 'Gene' AS feature_type, gene_id AS feature_id, stable_id, version FROM gene
  UNION SELECT DISTINCT database_name, 'Transcript', transcript_id, stable_id, version FROM transcript
  UNION SELECT DISTINCT database_name, 'Translation', translation_id, stable_id, version FROM translation)
SELECT *, {sql_versioned()} AS versioned_id FROM f
"""

LOOKUP_FOLD_ATTACH_SQL = f"""
WITH l AS (
  SELECT database_name, gene_id, {sql_set('description')} AS tx_descriptions, {sql_set('biotype')} AS tx_biotypes
  FROM transcript
  WHERE database_name IS NOT NULL AND gene_id IS NOT NULL AND description IS NOT NULL AND biotype IS NOT NULL
  GROUP BY ALL)
SELECT g.database_name, g.gene_id, g.stable_id,
       coalesce(l.tx_descriptions, []::VARCHAR[]) AS tx_descriptions,
       coalesce(l.tx_biotypes, []::VARCHAR[]) AS tx_biotypes
FROM gene g LEFT JOIN l ON l.database_name = g.database_name AND l.gene_id = g.gene_id
"""
