"""Expected-result SQL (DuckDB dialect) for genome selection and paging with default parameters."""

SELECT_GENOMES_SQL = """
WITH f AS (SELECT database_name, species_id,
                  min(meta_value) FILTER (WHERE meta_key = 'genome.genome_uuid') AS genome_uuid,
                  min(meta_value) FILTER (WHERE meta_key = 'species.division') AS division
           FROM meta GROUP BY ALL),
n AS (SELECT DISTINCT database_name, species_id, meta_value AS species FROM meta
      WHERE meta_key = 'species.production_name')
SELECT f.genome_uuid, n.species, n.database_name, f.division FROM n LEFT JOIN f USING (database_name, species_id)
"""

PAGE_GENOMES_SQL = f"""
WITH s AS ({SELECT_GENOMES_SQL}),
p AS (SELECT row_number() OVER (ORDER BY genome_uuid ASC NULLS FIRST, database_name ASC NULLS FIRST,
                                         species ASC NULLS FIRST) AS position, genome_uuid, species, database_name
      FROM s)
SELECT * FROM p WHERE position <= 50
"""
