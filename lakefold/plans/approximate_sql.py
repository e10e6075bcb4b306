"""Expected-result SQL (DuckDB dialect): exact answers that the estimates in `approximate` are checked against."""

from lakefold.plans.features_sql import TERM_LINKS_CTE
from lakefold.plans.reports_sql import DSCOPE_CTE, SCOPED_CUR_CTE

_SCOPED_TERMS_CTE = f"""{DSCOPE_CTE}, {TERM_LINKS_CTE},
st AS (SELECT DISTINCT d.species, t.database_name, t.transcript_id FROM transcript t
       JOIN dscope d ON d.database_name = t.database_name AND d.seq_region_id = t.seq_region_id),
x AS (SELECT DISTINCT st.species, st.database_name, st.transcript_id, l.display_label AS term
      FROM st JOIN links l USING (database_name, transcript_id))"""

GO_TERM_COOCCURRENCE_SQL = f"""
WITH {_SCOPED_TERMS_CTE}
SELECT a.species, a.term AS term_a, b.term AS term_b, count(*) AS transcripts
FROM x a JOIN x b ON a.species = b.species AND a.database_name = b.database_name
 AND a.transcript_id = b.transcript_id AND a.term < b.term
GROUP BY ALL HAVING count(*) >= 5
"""

EXACT_DISTINCT_GO_TERMS_SQL = f"""
WITH {_SCOPED_TERMS_CTE}
SELECT species, count(DISTINCT term) AS terms, count(DISTINCT (database_name, transcript_id)) AS transcripts
FROM x GROUP BY ALL
"""

SCOPED_CURRENT_LENGTHS_SQL = f"""
WITH {SCOPED_CUR_CTE}
SELECT species, seq_region_end - seq_region_start + 1 AS length FROM scur
"""

EXACT_LINK_COUNTS_BY_LABEL_SQL = """
SELECT x.display_label AS label, count(*) AS links
FROM object_xref o JOIN xref x ON x.database_name = o.database_name AND x.xref_id = o.xref_id
GROUP BY ALL
"""

HEAVY_HITTER_XREFS_SQL = f"""
WITH c AS ({EXACT_LINK_COUNTS_BY_LABEL_SQL}),
t AS (SELECT sum(links) AS n FROM c),
r AS (SELECT label, links AS est_links,
             row_number() OVER (ORDER BY links DESC, label ASC)::INTEGER AS rank
      FROM c, t WHERE links >= 0.015 * n)
SELECT * FROM r WHERE rank <= 20
"""
