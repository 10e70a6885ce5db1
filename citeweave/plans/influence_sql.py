"""DuckDB reference queries for the jobs in `influence` that have exact results."""

from citeweave.plans.common_sql import BYLINES, CITATIONS, STORED_SOURCE, build_query

MOST_CITED_PER_YEAR = build_query(
    STORED_SOURCE,
    CITATIONS,
    """
    SELECT year, row_number() OVER (PARTITION BY year ORDER BY n_citing DESC, id) AS place,
           id AS paper_id, n_citing,
           (SELECT max(n_citation) FROM papers WHERE papers.id = years.id) AS n_reported
    FROM years JOIN (SELECT dst, count(*) AS n_citing FROM citations GROUP BY dst) ON dst = id
    WHERE year IS NOT NULL QUALIFY place <= 10""",
)

RELATED_PAPER_SCORES = build_query(
    STORED_SOURCE,
    CITATIONS,
    BYLINES,
    """
    starts AS MATERIALIZED (
        SELECT DISTINCT id FROM bylines WHERE author_id IN (SELECT author_id FROM watched_authors)),
    moves AS MATERIALIZED (
        SELECT id AS src, coalesce(dst, id) AS dst, 1 / count(*) OVER (PARTITION BY id) AS chance
        FROM ids LEFT JOIN neighbours ON src = id),
    walk(k, id, chance) AS (
        SELECT 0, id, 1 / (SELECT count(*) FROM starts) FROM starts
        UNION ALL
        SELECT k + 1, dst, sum(walk.chance * moves.chance) FROM walk JOIN moves ON src = id
        WHERE k < 10 GROUP BY k, dst)""",
    """
    SELECT id AS paper_id, sum(0.15 * pow(0.85, k) * chance) AS score,
           id IN (FROM starts) AS is_start FROM walk GROUP BY id""",
)
