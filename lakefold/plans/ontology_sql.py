"""What the jobs of `ontology` return, as SQL over the lake tables."""

ANNOTATED_GENES_CTE = """
species AS (SELECT DISTINCT database_name, species_id, meta_value AS species FROM meta
            WHERE meta_key = 'species.production_name'),
own AS (
  SELECT DISTINCT s.species, g.database_name, g.gene_id, x.display_label AS term
  FROM gene g
  JOIN seq_region r USING (database_name, seq_region_id)
  JOIN species s USING (database_name, species_id)
  JOIN transcript t ON t.database_name = g.database_name AND t.gene_id = g.gene_id
  JOIN object_xref o ON o.database_name = g.database_name AND o.feature_id = t.transcript_id
   AND o.feature_type = 'Transcript'
  JOIN xref x ON x.database_name = g.database_name AND x.xref_id = o.xref_id
  JOIN external_db e ON e.external_db_id = x.external_db_id AND e.db_name = 'GO')"""

TERM_ANCESTOR_GENE_COUNTS_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT accession AS term, p AS parent FROM (SELECT accession, unnest(parents) AS p FROM ontology_term)
  WHERE p IS NOT NULL),
above AS (SELECT term, parent FROM edges UNION SELECT a.term, e.parent FROM above a JOIN edges e ON a.parent = e.term),
{ANNOTATED_GENES_CTE},
every AS (
  SELECT *, true AS direct FROM own
  UNION ALL
  SELECT o.species, o.database_name, o.gene_id, a.parent, false FROM own o JOIN above a ON a.term = o.term)
SELECT species, term, count(DISTINCT (database_name, gene_id))::BIGINT AS genes,
       (count(DISTINCT (database_name, gene_id)) FILTER (direct))::BIGINT AS direct_genes
FROM every GROUP BY ALL
"""

ONTOLOGY_TERM_NAMES_SQL = """
SELECT DISTINCT x.display_label AS term, t.name, t.namespace
FROM xref x JOIN external_db e ON e.external_db_id = x.external_db_id AND e.db_name = 'GO'
LEFT JOIN ontology_term t ON t.accession = x.display_label
"""
