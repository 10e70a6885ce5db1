"""DuckDB reference queries for the `communities` jobs that have a single correct result."""

from citeweave.plans.common_sql import CITATIONS, STORED_SOURCE, build_query

_COMMUNITIES = """
    voters AS MATERIALIZED (SELECT src, dst FROM neighbours UNION ALL SELECT id, id FROM ids),
    steps(step, id, label) AS (
        SELECT 0, id, id FROM ids
        UNION ALL
        SELECT step + 1, dst, first(label ORDER BY n DESC, label)
        FROM (SELECT step, dst, label, count(*) AS n FROM steps JOIN voters ON src = id
            WHERE step < 5 GROUP BY ALL)
        GROUP BY step, dst),
    communities AS MATERIALIZED (
        SELECT id AS paper_id, label AS community_id, count(*) OVER (PARTITION BY label) AS size
        FROM steps WHERE step = 5)"""

CITATION_COMMUNITIES = build_query(
    STORED_SOURCE, CITATIONS, _COMMUNITIES, "SELECT * FROM communities"
)

EXPORT_COMMUNITY_GRAPH = build_query(
    STORED_SOURCE,
    CITATIONS,
    _COMMUNITIES,
    """
    SELECT s.community_id AS source, d.community_id AS target, count(*) AS n_citations,
           s.size AS source_size, d.size AS target_size
    FROM citations JOIN communities s ON s.paper_id = src JOIN communities d ON d.paper_id = dst
    WHERE s.size >= 50 AND d.size >= 50 GROUP BY ALL""",
)
