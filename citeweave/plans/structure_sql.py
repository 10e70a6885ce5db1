"""DuckDB reference queries for the `structure` jobs."""

from citeweave.plans.common_sql import GRAPH, STORED_SOURCE, label, build_query, vid

_EDGE_DEGREES = """
    edge_degrees AS MATERIALIZED (
        SELECT s.degree AS src_degree, d.degree AS dst_degree
        FROM edges JOIN degrees s ON s.vid = src JOIN degrees d ON d.vid = dst)"""

DEGREE_FILTER_REPORT = build_query(
    STORED_SOURCE,
    GRAPH,
    _EDGE_DEGREES,
    """
    SELECT k::BIGINT AS min_degree,
           (SELECT count(*) FROM papers) AS n_papers,
           (SELECT count(*) FROM ids) AS n_ids,
           (SELECT count(*) FROM degrees WHERE degree >= k) AS n_vertices,
           (SELECT count(*) FROM edge_degrees WHERE src_degree >= k AND dst_degree >= k) AS n_edges
    FROM (VALUES (0), (3), (5)) thresholds(k)""",
)

DEGREE_THRESHOLD_SWEEP = build_query(
    STORED_SOURCE,
    GRAPH,
    _EDGE_DEGREES,
    """
    SELECT k AS degree, n_at,
           (SELECT count(*) FROM degrees WHERE degree >= k) AS n_vertices,
           (SELECT count(*) FROM edge_degrees WHERE src_degree >= k AND dst_degree >= k) AS n_edges
    FROM (SELECT degree AS k, count(*) AS n_at FROM degrees GROUP BY degree)""",
)

VERTEX_DEGREES = build_query(
    STORED_SOURCE, GRAPH, "SELECT * FROM degrees WHERE degree > 0"
)

DISTINCT_EDGES = build_query(
    STORED_SOURCE,
    GRAPH,
    "SELECT src, dst, relationship, count(*) AS n_edges FROM edges GROUP BY ALL",
)

MISSING_CITED_PAPERS = build_query(
    STORED_SOURCE,
    GRAPH,
    f"""
    SELECT *, vid NOT IN (SELECT vid FROM vertices) AS is_placeholder FROM (
        SELECT ref AS ref_id, {vid("ref")} AS vid, count(*) AS n_references,
               count(DISTINCT id) AS n_citing
        FROM mentions WHERE ref NOT IN (FROM ids) GROUP BY ref)""",
)

VERTEX_ID_COLLISIONS = build_query(
    STORED_SOURCE,
    GRAPH,
    """
    SELECT vid, count(*) AS n_rows, list(DISTINCT paper_id ORDER BY paper_id) AS paper_ids,
           if(count(DISTINCT paper_id) > 1, 'collision', 'repeated_id') AS cause
    FROM vertex_rows GROUP BY vid HAVING count(*) > 1""",
)

TITLE_LABEL_CLASHES = f"""
    SELECT {label("title")} AS label, count(DISTINCT id) AS n_papers,
           count(DISTINCT title) AS n_titles, min(id) AS first_id
    FROM papers WHERE id IS NOT NULL AND title IS NOT NULL GROUP BY 1 HAVING n_papers > 1"""
