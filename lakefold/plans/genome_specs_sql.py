"""What the exports of `genome_specs` return, as SQL over the lake tables."""

MANIFEST_SPEC_EXPORT_SQL = """
WITH species AS (
    SELECT DISTINCT database_name, species_id, meta_value AS species FROM meta WHERE meta_key = 'species.production_name'),
regions AS (
    SELECT r.database_name, r.seq_region_id, r.name, s.species FROM seq_region r JOIN species s USING (database_name, species_id)),
of_gene AS (
    SELECT database_name, gene_id, list_sort(list(DISTINCT biotype)) AS biotypes FROM transcript
    WHERE gene_id IS NOT NULL GROUP BY ALL),
of_region AS (
    SELECT database_name, seq_region_id, list_sort(list(DISTINCT biotype)) AS biotypes FROM gene GROUP BY ALL)
SELECT 'gene_note' AS data_type, r.species, g.gene_id AS id, g.description AS label, coalesce(t.biotypes, []) AS biotypes
FROM gene g JOIN regions r USING (database_name, seq_region_id) LEFT JOIN of_gene t USING (database_name, gene_id)
UNION ALL
SELECT 'region_content', r.species, r.seq_region_id, r.name, coalesce(t.biotypes, [])
FROM regions r LEFT JOIN of_region t USING (database_name, seq_region_id)
"""
