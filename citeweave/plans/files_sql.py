"""DuckDB reference queries for the jobs in `files` that can be expressed in SQL."""

from citeweave.plans.common_sql import RECORDS, build_query

LOAD_PAPER_FILES = build_query(RECORDS, "SELECT * FROM records")

_SAVED_ELEMENTS = r"""
    named AS MATERIALIZED (
        SELECT regexp_replace(file_name, '(_vertices|_edges)?\.json$', '') AS graph_name,
               regexp_extract(file_name, '(_vertices|_edges)?\.json$', 1) AS part,
               CASE WHEN json_valid(body) THEN body::JSON END AS doc
        FROM saved_graphs WHERE file_name LIKE '%.json'),
    lists AS MATERIALIZED (
        SELECT graph_name,
               CASE part WHEN '_vertices' THEN doc WHEN '_edges' THEN '[]'::JSON
               ELSE doc -> 'nodes' END AS nodes,
               CASE part WHEN '_edges' THEN doc WHEN '_vertices' THEN '[]'::JSON
                    ELSE coalesce(json_extract(doc, 'edges'),
                        json_extract(doc, 'links')) END AS edges,
               coalesce(json_type(nodes) = 'ARRAY' AND json_type(edges) = 'ARRAY',
                   false) AS is_valid
        FROM named),
    node_rows AS MATERIALIZED (
        SELECT graph_name, n.id, coalesce(n.label, n.title) AS label FROM (
            SELECT graph_name,
                   unnest(from_json(nodes,
                       '[{"id": "BIGINT", "label": "VARCHAR", "title": "VARCHAR"}]')) AS n
            FROM lists WHERE is_valid)),
    edge_rows AS MATERIALIZED (
        SELECT graph_name, e.source, e.target FROM (
            SELECT graph_name,
                   unnest(from_json(edges, '[{"source": "BIGINT", "target": "BIGINT"}]')) AS e
            FROM lists WHERE is_valid))"""

LOAD_SAVED_GRAPHS = build_query(
    _SAVED_ELEMENTS,
    """
    SELECT graph_name, 'node' AS kind, id, label FROM node_rows
    UNION ALL BY NAME
    SELECT graph_name, 'edge' AS kind, source, target FROM edge_rows""",
)

CHECK_SAVED_GRAPHS = build_query(
    _SAVED_ELEMENTS,
    """
    SELECT g AS graph_name,
           (SELECT count(*) FROM lists WHERE graph_name = g AND NOT is_valid) AS n_bad_files,
           (SELECT count(*) FROM node_rows WHERE graph_name = g) AS n_nodes,
           (SELECT count(*) FROM edge_rows WHERE graph_name = g) AS n_edges,
           (SELECT count(*) - count(DISTINCT id) FROM node_rows
               WHERE graph_name = g) AS n_repeated_nodes,
           (SELECT count(*) - count(DISTINCT (source, target)) FROM edge_rows
               WHERE graph_name = g) AS n_repeated_edges,
           (SELECT count(*) FROM edge_rows WHERE graph_name = g AND NOT (
                EXISTS (FROM node_rows WHERE graph_name = g AND id = source) AND
                EXISTS (FROM node_rows WHERE graph_name = g AND id = target))) AS n_dangling_edges
    FROM (SELECT DISTINCT graph_name AS g FROM lists)""",
)
