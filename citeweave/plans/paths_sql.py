"""DuckDB reference queries for the jobs in `paths` that have a unique result."""

from citeweave.plans.common_sql import CITATIONS, STORED_SOURCE, build_query

_STARTS = (
    "starts AS (SELECT id FROM ids WHERE id IN (SELECT from_id FROM path_requests))"
)

CITATION_ANCESTRY = build_query(
    STORED_SOURCE,
    CITATIONS,
    _STARTS,
    """
    reached(start_id, ancestor_id, depth) USING KEY (start_id, ancestor_id) AS (
        SELECT id, id, 0::BIGINT FROM starts
        UNION ALL
        SELECT DISTINCT r.start_id, dst, r.depth + 1
        FROM reached r JOIN citations ON src = r.ancestor_id
        ANTI JOIN recurring.reached known ON known.start_id = r.start_id
            AND known.ancestor_id = dst)""",
    """
    SELECT * FROM reached WHERE depth > 0""",
)

PAPER_NEIGHBOURHOODS = build_query(
    STORED_SOURCE,
    CITATIONS,
    _STARTS,
    """
    SELECT centre_id, paper_id, min(hops)::BIGINT AS hops FROM (
        SELECT id AS centre_id, id AS paper_id, 0 AS hops FROM starts
        UNION ALL SELECT id, dst, 1 FROM starts JOIN neighbours ON src = id
        UNION ALL SELECT id, b.dst, 2 FROM starts JOIN neighbours a ON a.src = id
        JOIN neighbours b ON b.src = a.dst)
    GROUP BY ALL""",
)
