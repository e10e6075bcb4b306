"""What the jobs of `releases` return, as SQL over the archives."""

_COLUMNS = {"stable_id": 0, "region_name": 0, "start": 0, "end": 0, "strand": 0, "biotype": 0, "source": 0, "gene_name": 0,
            "gene_symbol": 0, "transcript_stable_ids": 1, "synonym": 1, "go_terms": 1}


def _values(column: str, is_list: int, side: str) -> str:
    value = f"list_sort(list_distinct(\"{column}\"))" if is_list else f'"{column}"'
    return f"list_sort(list(DISTINCT {{'v': {value}}}) FILTER ({side}))"


_CHANGED = ", ".join(f"CASE WHEN {_values(c, t, 'is_new')} IS DISTINCT FROM {_values(c, t, 'NOT is_new')} THEN '{c}' END"
                     for c, t in _COLUMNS.items())
SIDES_CTE = r"""
last AS (SELECT DISTINCT release FROM gene_release ORDER BY release DESC LIMIT 2),
sides AS (SELECT *, release = (SELECT max(release) FROM last) AS is_new, regexp_replace(stable_id, '\.[0-9]+$', '') AS gene
          FROM gene_release WHERE stable_id IS NOT NULL AND release IN (SELECT release FROM last))"""

GENE_EXPORT_DIFF_SQL = f"""
WITH {SIDES_CTE},
compared AS (
  SELECT species, gene, bool_or(is_new) AS in_new, bool_or(NOT is_new) AS in_old,
         list_sort(list_filter([{_CHANGED}], lambda c: c IS NOT NULL)) AS columns
  FROM sides GROUP BY species, gene)
SELECT species, gene, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN columns ELSE [] END AS changed_columns
FROM compared WHERE NOT in_old OR NOT in_new OR len(columns) > 0
"""

RETIRED_GENE_SUCCESSORS_SQL = f"""
WITH {SIDES_CTE},
retired AS (SELECT species, gene FROM sides GROUP BY ALL HAVING NOT bool_or(is_new)),
pairs AS (
  SELECT a.species, a.gene, b.gene AS successor, max(least(a."end", b."end") - greatest(a.start, b.start) + 1) AS overlap
  FROM sides a JOIN sides b ON b.is_new AND a.species = b.species AND a.region_name = b.region_name AND a.strand = b.strand
   AND a.start <= b."end" AND b.start <= a."end"
  WHERE NOT a.is_new GROUP BY ALL),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY species, gene ORDER BY overlap DESC, successor) = 1)
SELECT species, gene, successor, overlap FROM retired LEFT JOIN best USING (species, gene)
"""

SPECIES_RELEASE_SUMMARY_SQL = """
WITH ids AS (
  SELECT DISTINCT species, release, 'Gene' AS kind, gene_id AS id FROM gene_release
  UNION SELECT species, release, feature_type, feature_id FROM feature_release),
every AS (SELECT * FROM (SELECT DISTINCT species FROM ids) CROSS JOIN (SELECT DISTINCT release FROM ids)),
sizes AS (
  SELECT species, release, count(*) FILTER (kind = 'Gene') AS genes, count(*) FILTER (kind = 'Transcript') AS transcripts,
         count(*) FILTER (kind = 'Translation') AS translations
  FROM every LEFT JOIN ids USING (species, release) GROUP BY ALL)
SELECT *, genes - lag(genes) OVER w AS genes_change, transcripts - lag(transcripts) OVER w AS transcripts_change,
       translations - lag(translations) OVER w AS translations_change
FROM sizes WINDOW w AS (PARTITION BY species ORDER BY release)
"""
