"""DuckDB reference queries for the `stages` jobs that can be expressed in SQL."""

from citeweave.plans.common_sql import (
    COMPONENTS,
    GRAPH,
    STORED_SOURCE,
    label,
    build_query,
)


def _union_graph_elements(vertices_sql: str, edges_sql: str) -> str:
    return f"""
        SELECT 'vertex' AS kind, * FROM ({vertices_sql})
        UNION ALL BY NAME
        SELECT 'edge' AS kind, * FROM ({edges_sql})"""


_TITLED = f"""
    titled AS MATERIALIZED (
        SELECT *, {label("title")} AS label FROM vertices WHERE title IS NOT NULL)"""
_TITLED_EDGES = "FROM edges WHERE src IN (SELECT vid FROM titled) AND dst IN (SELECT vid FROM titled)"
_ALL_EDGES = "SELECT src, dst, 'cites' AS relationship FROM all_edges"
_YEAR_EDGES = """
    year_edges AS MATERIALIZED (
        SELECT s.year AS src, d.year AS dst, 'inter-component' AS relationship
        FROM edges e JOIN vertices s ON s.vid = e.src JOIN vertices d ON d.vid = e.dst
        WHERE s.year != d.year)"""

CORE_COLUMNS = "SELECT id, title, year, refs FROM papers"

WIDE_COLUMNS = """
    SELECT id, title, doi, keywords, n_citation, year, issn, url, abstract, authors, doc_type,
           v12_authors, refs, v12_id
    FROM papers"""

PREVIEW = """
    SELECT id, title, year FROM papers
    ORDER BY id NULLS LAST, title NULLS LAST, year NULLS LAST LIMIT 10"""

PAPER_COUNT = "SELECT count(*) AS n_papers FROM papers"

DISTINCT_IDS = build_query(
    STORED_SOURCE,
    GRAPH,
    """
    SELECT count(DISTINCT paper_id) AS n_ids, count(DISTINCT vid) AS n_vids, n_ids AS n_wide_vids
    FROM vertex_rows""",
)

VERTEX_IDS = build_query(
    STORED_SOURCE, GRAPH, "SELECT DISTINCT paper_id, vid FROM vertex_rows"
)

PAPER_VERTICES = build_query(STORED_SOURCE, GRAPH, "SELECT * FROM vertex_rows")

REFERENCE_EDGES = build_query(STORED_SOURCE, GRAPH, _ALL_EDGES)

CITATION_EDGES = build_query(STORED_SOURCE, GRAPH, "SELECT * FROM edges")

CLOSED_GRAPH = build_query(
    STORED_SOURCE, GRAPH, _union_graph_elements("FROM vertices", "FROM edges")
)

OPEN_GRAPH = build_query(
    STORED_SOURCE,
    GRAPH,
    _union_graph_elements(
        """FROM vertices
           UNION ALL BY NAME (SELECT dst AS vid FROM all_edges EXCEPT SELECT vid FROM vertices)""",
        _ALL_EDGES,
    ),
)

GRAPH_COUNTS = build_query(
    STORED_SOURCE,
    GRAPH,
    """
    SELECT (SELECT count(*) FROM vertices) AS n_vertices,
           (SELECT count(*) FROM edges) AS n_edges""",
)

MIN_DEGREE_VERTICES = build_query(
    STORED_SOURCE, GRAPH, "SELECT vid FROM degrees WHERE degree >= 3"
)

WHOLE_GRAPH = build_query(
    STORED_SOURCE,
    GRAPH,
    "kept AS (SELECT vid FROM degrees WHERE degree >= 3)",
    _union_graph_elements(
        "FROM vertices WHERE vid IN (FROM kept)",
        "FROM edges WHERE src IN (FROM kept) AND dst IN (FROM kept)",
    ),
)

LABELLED_VERTICES = build_query(
    STORED_SOURCE, GRAPH, "SELECT * FROM vertices WHERE title IS NOT NULL"
)

RESTRICT_EDGES = build_query(STORED_SOURCE, GRAPH, _TITLED, f"SELECT * {_TITLED_EDGES}")

INDUCED_SUBGRAPH = build_query(
    STORED_SOURCE,
    GRAPH,
    _TITLED,
    _union_graph_elements("SELECT * EXCLUDE (label) FROM titled", _TITLED_EDGES),
)

COMPONENT_SIZES = build_query(
    STORED_SOURCE, COMPONENTS, "SELECT DISTINCT component_id, size FROM labels"
)

TOP_COMPONENTS = f"{COMPONENT_SIZES} ORDER BY size DESC, component_id LIMIT 10"

LARGE_COMPONENTS = f"{COMPONENT_SIZES} WHERE size >= 5"

LARGE_COMPONENT_COUNT = f"SELECT count(*) AS n_components FROM ({LARGE_COMPONENTS})"

COMPONENT_GRAPH = build_query(
    STORED_SOURCE,
    COMPONENTS,
    _union_graph_elements(
        "SELECT DISTINCT component_id AS vid, size FROM labels WHERE size >= 5",
        """SELECT s.component_id AS src, d.component_id AS dst, 'inter-component' AS relationship
       FROM edges e JOIN labels s ON s.vid = e.src JOIN labels d ON d.vid = e.dst
       WHERE s.component_id != d.component_id""",
    ),
)

PAPERS_WITH_COMPONENT = build_query(
    STORED_SOURCE,
    COMPONENTS,
    """
    SELECT component_id, paper_id, title, year FROM vertex_rows JOIN labels USING (vid)""",
)

COMPONENT_MEMBERS = build_query(
    STORED_SOURCE,
    COMPONENTS,
    """
    SELECT vid, component_id, degree FROM labels JOIN degrees USING (vid)
    WHERE size >= 5 AND degree > 0""",
)

COMPONENT_PAPERS = build_query(
    STORED_SOURCE,
    COMPONENTS,
    """
    SELECT component_id, page, list(paper_id ORDER BY paper_id) AS papers FROM (
        SELECT *,
               (row_number() OVER (PARTITION BY component_id ORDER BY paper_id) - 1) // 1000 AS page
        FROM (SELECT DISTINCT component_id, paper_id FROM vertex_rows JOIN labels USING (vid)
            WHERE size >= 5))
    GROUP BY ALL""",
)

EDGE_COMPONENTS = build_query(
    STORED_SOURCE,
    COMPONENTS,
    """
    SELECT src, dst, s.component_id AS src_group, d.component_id AS dst_group
    FROM edges JOIN labels s ON s.vid = src JOIN labels d ON d.vid = dst""",
)

CONTRACT_EDGES = build_query(
    STORED_SOURCE, GRAPH, _YEAR_EDGES, "SELECT * FROM year_edges"
)

GRAPH_FROM_EDGES = build_query(
    STORED_SOURCE,
    GRAPH,
    _YEAR_EDGES,
    _union_graph_elements(
        "SELECT src AS vid FROM year_edges UNION SELECT dst FROM year_edges",
        "FROM year_edges",
    ),
)

SANITIZE_TITLES = f"SELECT id, title, {label('title')} AS label FROM papers"

EDGE_TITLES = build_query(
    STORED_SOURCE,
    GRAPH,
    _TITLED,
    """
    SELECT s.label AS source, d.label AS target FROM edges JOIN titled s ON s.vid = src
    JOIN titled d ON d.vid = dst""",
)

NUMBER_EDGES = build_query(
    STORED_SOURCE,
    GRAPH,
    """
    SELECT 'e' || (row_number() OVER (ORDER BY src, dst) - 1) AS id, src AS source, dst AS target
    FROM edges""",
)

STYLE_VERTICES = build_query(
    STORED_SOURCE,
    GRAPH,
    _TITLED,
    "SELECT vid, label, 'red' AS color, 10::BIGINT AS size FROM titled",
)

DELIMITED_RECORDS = build_query(
    STORED_SOURCE,
    GRAPH,
    _TITLED,
    r"""
    SELECT vid, if(regexp_matches(label, '^$|^[ \t-\r]|[ \t-\r]$|[\r\n]'), '"' || label || '"',
               label) || ';red;10' AS line
    FROM titled""",
)
