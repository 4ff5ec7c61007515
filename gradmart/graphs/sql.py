"""DuckDB SQL reference implementations of the graph analyses, used to verify results in tests."""

from gradmart.analytics.sql import LOCATED_ADVERTS
from gradmart.audits.sql import NORMALIZED_COMPANY

# Transitive closure of ``links``, which must include a self-loop for every node.
_REACHABILITY_CTE = "reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)"

LABOUR_MARKET_AREAS = f"""
    WITH RECURSIVE seen AS (
        SELECT DISTINCT job_id, [country_name, city_name] AS place FROM job_postings WHERE city_name IS NOT NULL),
    links(a, b) AS (SELECT x.place, y.place FROM seen x JOIN seen y USING (job_id) UNION SELECT place, place FROM seen),
    {_REACHABILITY_CTE}
    SELECT a[1] AS country_name, a[2] AS city_name, min(b)[1] AS area_country, min(b)[2] AS area_city,
           count(*) AS area_size
    FROM reach GROUP BY a
"""

COMPANY_ALIAS_GROUPS = f"""
    WITH RECURSIVE seen AS (SELECT DISTINCT job_id, company FROM job_postings WHERE company != 'Unknown'),
    employers AS (
        SELECT company, {NORMALIZED_COMPANY} AS plain, count(*) AS uses
        FROM job_postings WHERE company != 'Unknown' GROUP BY company),
    links(a, b) AS (
        SELECT x.company, y.company FROM seen x JOIN seen y USING (job_id)
        UNION SELECT x.company, y.company FROM employers x JOIN employers y USING (plain)),
    {_REACHABILITY_CTE}
    SELECT a AS company, first(b ORDER BY uses DESC, b) AS canonical_name, count(*) AS group_size
    FROM reach JOIN employers ON b = employers.company GROUP BY a
"""

CITY_HIRING_RANK = """
    WITH RECURSIVE hiring AS (
        SELECT [country_name, city_name] AS place, [company] AS employer, count(DISTINCT job_id) AS weight
        FROM job_postings WHERE job_id IS NOT NULL AND city_name IS NOT NULL AND company != 'Unknown' GROUP BY ALL),
    links AS (
        SELECT a, b, weight / sum(weight) OVER (PARTITION BY a) AS part, count(DISTINCT a) OVER () AS nodes
        FROM (SELECT place AS a, employer AS b, weight FROM hiring
              UNION ALL SELECT employer, place, weight FROM hiring)),
    scores(step, node, neighbours, score) AS (
        SELECT 0, a, count(*), 1 / min(nodes) FROM links GROUP BY a
        UNION ALL
        SELECT step + 1, b, count(*), 0.15 / min(nodes) + 0.85 * sum(score * part)
        FROM scores JOIN links ON node = a WHERE step < 20 GROUP BY step, b)
    SELECT node[1] AS country_name, node[2] AS city_name, neighbours AS companies, score
    FROM scores WHERE step = 20 AND len(node) = 2
"""

POSTING_HOTSPOTS = f"""
    WITH RECURSIVE dense AS (
        SELECT [floor(32 * latitude)::INT, floor(32 * longitude)::INT] AS cell, count(*) AS held
        FROM ({LOCATED_ADVERTS}) GROUP BY ALL HAVING held >= 3),
    links(a, b) AS (
        SELECT x.cell, y.cell FROM dense x
        JOIN dense y ON y.cell[1] BETWEEN x.cell[1] - 1 AND x.cell[1] + 1 AND abs(x.cell[2] - y.cell[2]) <= 1),
    {_REACHABILITY_CTE}
    SELECT a[1] AS cell_y, a[2] AS cell_x, count(*) AS cells, sum(held)::BIGINT AS adverts
    FROM reach JOIN dense ON b = cell GROUP BY a HAVING a = min(b)
"""
