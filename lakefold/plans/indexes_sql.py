"""Expected-result SQL (DuckDB dialect, one view per lake table) for the indexes in `indexes`."""

from lakefold.plans.features_sql import sql_set, sql_versioned
from lakefold.plans.reports_sql import DSCOPE_CTE, GENE_FACTS_CTE, SCOPED_CUR_CTE

_VERSIONS_CTE = f"""gv AS (
  SELECT DISTINCT d.species, g.database_name, g.gene_id, {sql_versioned('g.')} AS vid FROM gene g
  JOIN dscope d ON d.database_name = g.database_name AND d.seq_region_id = g.seq_region_id)"""

_SYMBOLS_CTE = f"""{SCOPED_CUR_CTE},
sym AS (SELECT c.species, c.database_name, c.gene_id, c.stable_id, c.version, x.display_label,
               regexp_replace(lower(x.display_label), '^\\s+|\\s+$', '', 'g') AS symbol_key
        FROM scur c JOIN xref x ON x.database_name = c.database_name AND x.xref_id = c.display_xref_id)"""

SYMBOL_COLLISIONS_SQL = f"""
WITH {_SYMBOLS_CTE}
SELECT species, symbol_key, count(DISTINCT (database_name, gene_id)) AS genes, {sql_set('display_label')} AS labels
FROM sym GROUP BY ALL HAVING count(DISTINCT (database_name, gene_id)) >= 2
"""

CROSS_SPECIES_SYMBOL_MATCHES_SQL = f"""
WITH {_SYMBOLS_CTE},
g AS (SELECT DISTINCT symbol_key, species, {sql_versioned()} AS gene FROM sym WHERE stable_id IS NOT NULL)
SELECT a.symbol_key, a.species AS species_a, a.gene AS gene_a, b.species AS species_b, b.gene AS gene_b
FROM g a JOIN g b ON a.symbol_key = b.symbol_key AND a.species < b.species
"""

_GENE_SETS_CTE = f"""{DSCOPE_CTE}, {GENE_FACTS_CTE}, {_VERSIONS_CTE},
gs AS (SELECT database_name, gene_id, {sql_set('term')} AS go_terms FROM gfacts GROUP BY ALL),
sgs AS (SELECT DISTINCT gv.species, gs.database_name, gs.gene_id, gs.go_terms
        FROM gs JOIN gv USING (database_name, gene_id))"""

IDENTICAL_GO_PROFILES_SQL = f"""
WITH {_GENE_SETS_CTE},
grp AS (SELECT species, go_terms, count(DISTINCT (database_name, gene_id)) AS genes FROM sgs GROUP BY ALL
        HAVING count(DISTINCT (database_name, gene_id)) >= 2),
ids AS (SELECT s.species, s.go_terms, {sql_set('gv.vid')} AS gene_ids
        FROM sgs s JOIN gv USING (species, database_name, gene_id) GROUP BY ALL)
SELECT grp.species, grp.go_terms, grp.genes, coalesce(ids.gene_ids, []::VARCHAR[]) AS gene_ids
FROM grp LEFT JOIN ids USING (species, go_terms)
"""

GO_TERM_GENE_INDEX_SQL = f"""
WITH {DSCOPE_CTE}, {GENE_FACTS_CTE}, {_VERSIONS_CTE}
SELECT gv.species, f.term, {sql_set('gv.vid')} AS gene_ids
FROM (SELECT DISTINCT database_name, gene_id, term FROM gfacts) f JOIN gv USING (database_name, gene_id)
GROUP BY ALL
"""

STABLE_ID_LOOKUP_SQL = f"""
WITH {DSCOPE_CTE},
txr AS (SELECT DISTINCT database_name, transcript_id, seq_region_id FROM transcript),
f AS (SELECT stable_id, 'Gene' AS feature_type, database_name, gene_id AS feature_id, seq_region_id FROM gene
      UNION ALL SELECT stable_id, 'Transcript', database_name, transcript_id, seq_region_id FROM transcript
      UNION ALL SELECT tl.stable_id, 'Translation', tl.database_name, tl.translation_id, txr.seq_region_id
      FROM translation tl LEFT JOIN txr ON txr.database_name = tl.database_name AND txr.transcript_id = tl.transcript_id)
SELECT DISTINCT f.stable_id, f.feature_type, f.database_name, f.feature_id, d.species
FROM f LEFT JOIN dscope d ON d.database_name = f.database_name AND d.seq_region_id = f.seq_region_id
WHERE f.stable_id IS NOT NULL
"""

GENE_XREF_MAP_SQL = f"""
WITH tx AS (SELECT database_name, transcript_id, gene_id FROM transcript WHERE gene_id IS NOT NULL),
fm AS (SELECT database_name, 'Gene' AS feature_type, gene_id AS feature_id, gene_id FROM gene
       UNION SELECT database_name, 'Transcript', transcript_id, gene_id FROM tx
       UNION SELECT tl.database_name, 'Translation', tl.translation_id, tx.gene_id FROM translation tl
             JOIN tx ON tx.database_name = tl.database_name AND tx.transcript_id = tl.transcript_id),
l AS (SELECT fm.database_name, fm.gene_id, e.db_name, x.display_label, o.feature_type
      FROM object_xref o
      JOIN fm ON fm.database_name = o.database_name AND fm.feature_type = o.feature_type AND fm.feature_id = o.feature_id
      JOIN xref x ON x.database_name = o.database_name AND x.xref_id = o.xref_id
      JOIN external_db e ON e.external_db_id = x.external_db_id)
SELECT l.database_name, l.gene_id, l.db_name, {sql_set('display_label')} AS labels, {sql_set('feature_type')} AS via
FROM l WHERE EXISTS (SELECT 1 FROM gene g WHERE g.database_name = l.database_name AND g.gene_id = l.gene_id)
GROUP BY ALL
"""

PROJECTION_PARENT_RESOLVE_SQL = f"""
WITH {DSCOPE_CTE},
c AS (SELECT DISTINCT a.database_name, a.gene_id, a.value AS parent_stable_id FROM gene_attrib a
      JOIN attrib_type t USING (attrib_type_id) WHERE t.code = 'proj_parent_g'),
p AS (SELECT g.stable_id AS parent_stable_id, g.database_name AS parent_database, g.gene_id AS parent_gene_id,
             min(d.species) AS parent_species
      FROM gene g LEFT JOIN dscope d ON d.database_name = g.database_name AND d.seq_region_id = g.seq_region_id
      WHERE g.stable_id IS NOT NULL GROUP BY ALL)
SELECT c.database_name, c.gene_id, c.parent_stable_id, p.parent_database, p.parent_gene_id, p.parent_species
FROM c LEFT JOIN p USING (parent_stable_id)
"""
