"""Expected-result SQL (DuckDB dialect, one view per lake table) stating what the wide exports hold.

Used by the test suite to check the Spark exports row for row.
"""

from lakefold.plans.features_sql import SCOPE_CTE, TERM_LINKS_CTE, sql_set, sql_versioned

_GENE_CODES = {"GeneGC": "GC_content", "havana_cv": "havana_cv", "proj_parent_g": "proj_parent_gene",
               "name": "alternative_name"}
_TRANSCRIPT_CODES = {"miRNA": "miRNA_coordinates", "Frameshift": "frameshift", "ncRNA": "ncRNA",
                     "MANE_Select": "MANE_select", "MANE_Plus_Clinical": "MANE_plus_clinical"}


def _code_sets(codes: dict) -> str:
    return ",\n       ".join(sql_set("value", f"code = '{c}'") + f" AS {out}"
                             for c, out in codes.items())


GENE_MAIN_CTE = f"""{SCOPE_CTE},
gene_main AS (
  SELECT g.database_name, g.gene_id, {sql_versioned('g.')} AS stable_id, sc.region_name,
         g.seq_region_start AS start, g.seq_region_end AS "end", g.seq_region_strand AS strand, g.biotype, g.source,
         g.description AS gene_name, x.display_label AS gene_symbol, x.dbprimary_acc AS nomenclature_symbol,
         e.db_display_name AS nomenclature_provider, ct.stable_id AS canonical_transcript, sc.species
  FROM gene g
  JOIN scope sc ON sc.database_name = g.database_name AND sc.seq_region_id = g.seq_region_id
  JOIN transcript ct ON ct.database_name = g.database_name AND ct.transcript_id = g.canonical_transcript_id
  LEFT JOIN xref x ON x.database_name = g.database_name AND x.xref_id = g.display_xref_id
  LEFT JOIN external_db e ON e.external_db_id = x.external_db_id)"""

TRANSCRIPT_MAIN_CTE = f"""{SCOPE_CTE},
transcript_main AS (
  SELECT t.database_name, t.transcript_id, {sql_versioned('t.')} AS stable_id, sc.region_name,
         t.seq_region_start AS start, t.seq_region_end AS "end", t.seq_region_strand AS strand, t.biotype, t.source,
         t.description, x.display_label AS transcript_symbol, sc.species
  FROM transcript t
  JOIN scope sc ON sc.database_name = t.database_name AND sc.seq_region_id = t.seq_region_id
  LEFT JOIN xref x ON x.database_name = t.database_name AND x.xref_id = t.display_xref_id)"""

TRANSLATION_MAIN_CTE = f"""{SCOPE_CTE},
translation_main AS (
  SELECT tl.database_name, tl.transcript_id, tl.translation_id, {sql_versioned('tl.')} AS stable_id,
         tl.seq_start AS start, tl.seq_end AS "end", sc.species
  FROM translation tl
  JOIN transcript t ON t.database_name = tl.database_name AND t.transcript_id = tl.transcript_id
  JOIN scope sc ON sc.database_name = t.database_name AND sc.seq_region_id = t.seq_region_id)"""

GENE_TABLE_SQL = f"""
WITH {GENE_MAIN_CTE}, {TERM_LINKS_CTE},
tx AS (SELECT database_name, gene_id, transcript_id, {sql_versioned()} AS vid FROM transcript),
tl AS (SELECT database_name, transcript_id, {sql_versioned()} AS vid FROM translation),
s_tx AS (SELECT database_name, gene_id, {sql_set('vid')} AS v FROM tx GROUP BY ALL),
s_tl AS (SELECT tx.database_name, tx.gene_id, {sql_set('tl.vid')} AS v
         FROM tx JOIN tl USING (database_name, transcript_id) GROUP BY ALL),
s_syn AS (SELECT g.database_name, g.gene_id, {sql_set('s.synonym')} AS v
          FROM gene g JOIN external_synonym s ON s.database_name = g.database_name AND s.xref_id = g.display_xref_id
          GROUP BY ALL),
s_attr AS (SELECT a.database_name, a.gene_id,
       {_code_sets(_GENE_CODES)}
       FROM gene_attrib a JOIN attrib_type USING (attrib_type_id) GROUP BY ALL),
s_go AS (SELECT t.database_name, t.gene_id, {sql_set('l.display_label')} AS v
         FROM transcript t JOIN links l ON l.database_name = t.database_name AND l.transcript_id = t.transcript_id
         GROUP BY ALL)
SELECT m.gene_id, m.stable_id, m.region_name, m.start, m."end", m.strand, m.biotype, m.source, m.gene_name,
       m.gene_symbol, m.nomenclature_symbol, m.nomenclature_provider, m.canonical_transcript,
       coalesce(s_tx.v, []::VARCHAR[]) AS transcript_stable_ids,
       coalesce(s_tl.v, []::VARCHAR[]) AS translation_stable_ids,
       coalesce(s_syn.v, []::VARCHAR[]) AS synonym,
       coalesce(s_attr.GC_content, []::VARCHAR[]) AS GC_content,
       coalesce(s_attr.havana_cv, []::VARCHAR[]) AS havana_cv,
       coalesce(s_attr.proj_parent_gene, []::VARCHAR[]) AS proj_parent_gene,
       coalesce(s_attr.alternative_name, []::VARCHAR[]) AS alternative_name,
       coalesce(s_go.v, []::VARCHAR[]) AS go_terms,
       m.species
FROM gene_main m
LEFT JOIN s_tx USING (database_name, gene_id)
LEFT JOIN s_tl USING (database_name, gene_id)
LEFT JOIN s_syn USING (database_name, gene_id)
LEFT JOIN s_attr USING (database_name, gene_id)
LEFT JOIN s_go USING (database_name, gene_id)
"""

TRANSCRIPT_TABLE_SQL = f"""
WITH {TRANSCRIPT_MAIN_CTE}, {TERM_LINKS_CTE},
s_attr AS (SELECT a.database_name, a.transcript_id,
       {_code_sets(_TRANSCRIPT_CODES)}
       FROM transcript_attrib a JOIN attrib_type USING (attrib_type_id) GROUP BY ALL),
s_go AS (SELECT database_name, transcript_id, {sql_set('display_label')} AS v FROM links GROUP BY ALL)
SELECT m.transcript_id, m.stable_id, m.region_name, m.start, m."end", m.strand, m.biotype, m.source, m.description,
       m.transcript_symbol,
       coalesce(s_attr.miRNA_coordinates, []::VARCHAR[]) AS miRNA_coordinates,
       coalesce(s_attr.frameshift, []::VARCHAR[]) AS frameshift,
       coalesce(s_attr.ncRNA, []::VARCHAR[]) AS ncRNA,
       coalesce(s_attr.MANE_select, []::VARCHAR[]) AS MANE_select,
       coalesce(s_attr.MANE_plus_clinical, []::VARCHAR[]) AS MANE_plus_clinical,
       coalesce(s_go.v, []::VARCHAR[]) AS go_terms,
       m.species
FROM transcript_main m
LEFT JOIN s_attr USING (database_name, transcript_id)
LEFT JOIN s_go USING (database_name, transcript_id)
"""

TRANSLATION_TABLE_SQL = f"""
WITH {TRANSLATION_MAIN_CTE}, {TERM_LINKS_CTE},
s_go AS (SELECT database_name, transcript_id, {sql_set('display_label')} AS v FROM links GROUP BY ALL)
SELECT m.translation_id, m.stable_id, m.start, m."end", coalesce(s_go.v, []::VARCHAR[]) AS go_terms, m.species
FROM translation_main m LEFT JOIN s_go USING (database_name, transcript_id)
"""

GENOME_EXPORT_SQL = f"""
WITH {GENE_MAIN_CTE}, transcript_main AS (
  SELECT sc.species FROM transcript t
  JOIN scope sc ON sc.database_name = t.database_name AND sc.seq_region_id = t.seq_region_id),
translation_main AS (
  SELECT sc.species FROM translation tl
  JOIN transcript t ON t.database_name = tl.database_name AND t.transcript_id = tl.transcript_id
  JOIN scope sc ON sc.database_name = t.database_name AND sc.seq_region_id = t.seq_region_id),
species AS (SELECT DISTINCT meta_value AS species FROM meta WHERE meta_key = 'species.production_name'),
counts AS (
  SELECT 'gene' AS data_type, species, count(*) AS n FROM gene_main GROUP BY ALL
  UNION ALL SELECT 'transcript', species, count(*) FROM transcript_main GROUP BY ALL
  UNION ALL SELECT 'translation', species, count(*) FROM translation_main GROUP BY ALL),
types AS (SELECT * FROM (VALUES ('gene'), ('transcript'), ('translation')) v(data_type))
SELECT types.data_type, species.species, coalesce(counts.n, 0)::BIGINT AS rows
FROM types CROSS JOIN species
LEFT JOIN counts ON counts.data_type = types.data_type AND counts.species = species.species
"""


def _page_export_sql() -> str:
    from lakefold.plans.catalogue_sql import PAGE_GENOMES_SQL
    return f"""
WITH counts AS ({GENOME_EXPORT_SQL}),
page AS (SELECT species FROM ({PAGE_GENOMES_SQL}))
SELECT counts.* FROM counts WHERE species IN (SELECT species FROM page)
"""


GENOME_PAGE_EXPORT_SQL = _page_export_sql()

CATALOGUE_GENOME_EXPORT_SQL = f"""
WITH counts AS ({GENOME_EXPORT_SQL}),
names AS (SELECT DISTINCT database_name, meta_value AS species FROM meta WHERE meta_key = 'species.production_name'),
chosen AS (SELECT * FROM genome_dataset WHERE dataset_type = 'genebuild' AND dataset_status = 'Submitted'),
per_genome AS (
  SELECT database_name, species, sum(CASE WHEN data_type = 'gene' THEN rows ELSE 0 END)::BIGINT AS genes,
         sum(CASE WHEN data_type = 'transcript' THEN rows ELSE 0 END)::BIGINT AS transcripts,
         sum(CASE WHEN data_type = 'translation' THEN rows ELSE 0 END)::BIGINT AS translations
  FROM names JOIN counts USING (species) GROUP BY ALL),
exported AS (
  SELECT database_name, species, coalesce(genes, 0) AS genes, coalesce(transcripts, 0) AS transcripts,
         coalesce(translations, 0) AS translations
  FROM (SELECT DISTINCT database_name, species FROM chosen) LEFT JOIN per_genome USING (database_name, species))
SELECT d.dataset_uuid, d.genome_uuid, d.species, d.database_name, d.organism_group_type, d.division, d.dataset_type,
       CASE WHEN d.dataset_uuid IN (SELECT dataset_uuid FROM chosen) THEN 'Processed' ELSE d.dataset_status END
         AS dataset_status, e.genes, e.transcripts, e.translations
FROM genome_dataset d LEFT JOIN exported e USING (database_name, species)
"""
