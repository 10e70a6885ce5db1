"""DuckDB reference queries for the `streams` job results after the entire feed is processed."""

from citeweave.plans.common_sql import (
    CITATIONS,
    CURRENT_CHANGES,
    RECORDS,
    components,
    build_query,
)

_UPSERTS = (
    "source AS (SELECT * FROM paper_changes WHERE id IS NOT NULL AND op != 'delete')"
)

STREAM_PAPER_FILES = build_query(
    RECORDS,
    """
    SELECT file_name, if(items IS NULL, 'rejected', 'loaded') AS status,
           coalesce(len(items), 0) AS n_records,
           coalesce(len(list_filter(items, lambda r: r.id IS NULL)), 0) AS n_null_ids,
           coalesce(list_sum(list_transform(items, lambda r: len(r."references"))),
               0)::BIGINT AS n_references
    FROM parsed_files""",
)

STREAM_LATEST_PAPERS = build_query(
    CURRENT_CHANGES,
    """
    SELECT id, change_id, title, year, refs FROM current_changes WHERE op != 'delete'""",
)

STREAM_DAILY_TOP_CITED = build_query(
    _UPSERTS,
    """
    SELECT change_day,
           row_number() OVER (PARTITION BY change_day ORDER BY count(DISTINCT id) DESC,
               cited_id) AS place,
           cited_id, count(DISTINCT id) AS n_citing
    FROM (SELECT changed_at::DATE AS change_day, id, unnest(refs) AS cited_id FROM source
          WHERE received_at <= changed_at + INTERVAL 24 HOURS)
    WHERE cited_id NOT IN ('', id) GROUP BY change_day, cited_id QUALIFY place <= 10""",
)

STREAM_RESOLVED_CITATIONS = build_query(
    _UPSERTS,
    """
    pairs AS (
        SELECT id AS src_id, ref AS dst_id, min(received_at) AS mentioned_at
        FROM (SELECT id, received_at, unnest(refs) AS ref FROM source) WHERE ref != id
        GROUP BY ALL),
    arrivals AS (SELECT id AS dst_id, min(received_at) AS arrived_at FROM source GROUP BY id)""",
    """
    SELECT src_id, dst_id,
           CASE WHEN dst_id IN (SELECT id FROM papers) THEN 'stored'
                WHEN arrived_at IS NOT NULL THEN 'arrived' ELSE 'waiting' END AS status,
           CASE WHEN dst_id IN (SELECT id FROM papers) THEN 0
                WHEN arrived_at IS NOT NULL
                    THEN greatest((epoch_us(arrived_at) - epoch_us(mentioned_at)) // 1000000, 0)
           END AS wait_seconds
    FROM pairs LEFT JOIN arrivals USING (dst_id)""",
)

STREAM_DEGREE_FILTER = build_query(
    CURRENT_CHANGES,
    """
    live AS MATERIALIZED (SELECT id, refs FROM current_changes WHERE op != 'delete'),
    edges AS MATERIALIZED (
        FROM (SELECT id AS src, unnest(refs) AS dst FROM live)
        WHERE dst IN (SELECT id FROM live))""",
    """
    SELECT *, in_degree + out_degree AS degree FROM (
        SELECT id AS paper_id, (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
               (SELECT count(*) FROM edges WHERE src = id) AS out_degree
        FROM live)
    WHERE in_degree + out_degree >= 3""",
)

STREAM_COMPONENTS = build_query(
    _UPSERTS,
    CITATIONS,
    components("labels", "FROM ids", "FROM citations"),
    "SELECT vid AS paper_id, component_id, size FROM labels",
)
