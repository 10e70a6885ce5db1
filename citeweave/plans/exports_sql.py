"""DuckDB reference queries for the jobs in `exports`."""

from citeweave.plans.common_sql import (
    COMPONENTS,
    DELIVERY_SOURCE,
    GRAPH,
    components,
    label,
    build_query,
)

EXPORT_COMPONENTS_JSON = build_query(
    DELIVERY_SOURCE,
    COMPONENTS,
    """
    SELECT DISTINCT paper_id, component_id, size AS n_vertices
    FROM vertex_rows JOIN labels USING (vid) WHERE size >= 50""",
)

EXPORT_COMPONENTS_CSV = build_query(
    DELIVERY_SOURCE,
    COMPONENTS,
    """
    SELECT component_id AS id, 'red' AS color, 10::BIGINT AS size,
           count(DISTINCT paper_id) AS n_papers
    FROM vertex_rows JOIN labels USING (vid) WHERE labels.size >= 50 GROUP BY component_id""",
)

EXPORT_WHOLE_GRAPH_JSON = build_query(
    DELIVERY_SOURCE,
    GRAPH,
    "kept AS (SELECT vid FROM degrees WHERE degree >= 3)",
    """
    SELECT 'vertex' AS kind, vid AS id, title AS label, NULL::BIGINT AS source,
           NULL::BIGINT AS target
    FROM vertices WHERE vid IN (FROM kept) AND title IS NOT NULL
    UNION ALL
    SELECT 'edge', NULL, NULL, src, dst FROM edges
    WHERE src IN (FROM kept) AND dst IN (FROM kept)""",
)

EXPORT_WHOLE_GRAPH_CSV = build_query(
    DELIVERY_SOURCE,
    GRAPH,
    f"""
    kept AS (
        SELECT vid, {label("title")} AS label FROM vertices JOIN degrees USING (vid)
        WHERE degree >= 5 AND title IS NOT NULL)""",
    """
    SELECT 'metadata' AS kind, label AS id, 'red' AS color, 10::BIGINT AS size,
           NULL::VARCHAR AS source, NULL::VARCHAR AS target
    FROM kept
    UNION ALL
    SELECT 'edge', NULL, NULL, NULL, s.label, d.label FROM edges JOIN kept s ON s.vid = src
    JOIN kept d ON d.vid = dst""",
)

EXPORT_NODE_LINK_GRAPH = build_query(
    DELIVERY_SOURCE,
    GRAPH,
    """
    SELECT 'node' AS kind, vid AS id, paper_id, title, year FROM vertices
    UNION ALL BY NAME
    SELECT 'link' AS kind, src AS source, dst AS target, relationship FROM edges""",
)

LABEL_OPEN_GRAPH_COMPONENTS = build_query(
    DELIVERY_SOURCE,
    GRAPH,
    components(
        "labels",
        "SELECT vid FROM vertices UNION SELECT dst FROM all_edges",
        "SELECT src, dst FROM all_edges",
    ),
    "SELECT component_id, paper_id, title, year FROM vertex_rows JOIN labels USING (vid)",
)
