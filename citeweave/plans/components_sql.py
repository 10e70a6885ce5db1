"""DuckDB reference queries for the `components` jobs."""

from citeweave.plans.common_sql import (
    CITATIONS,
    COMPONENTS,
    GRAPH,
    RECORDS,
    STORED_SOURCE,
    components,
    build_query,
)

_SIZES = "sizes AS MATERIALIZED (SELECT DISTINCT component_id, size FROM labels)"

CONNECTED_COMPONENTS = build_query(STORED_SOURCE, COMPONENTS, "SELECT * FROM labels")

LARGEST_COMPONENTS = build_query(
    STORED_SOURCE,
    COMPONENTS,
    _SIZES,
    """
    SELECT row_number() OVER (ORDER BY size DESC, component_id) AS place, component_id, size,
           size / (SELECT count(*) FROM vertices) AS share,
           (SELECT count(*) FROM sizes WHERE size >= 50) AS n_large
    FROM sizes QUALIFY place <= 10""",
)

LARGE_COMPONENT_SUBGRAPH = build_query(
    STORED_SOURCE,
    COMPONENTS,
    """
    SELECT vid, component_id, degree, paper_id
    FROM labels JOIN degrees USING (vid) JOIN vertices USING (vid) WHERE size >= 50""",
)

COMPONENT_SIZE_DISTRIBUTION = build_query(
    STORED_SOURCE,
    COMPONENTS,
    _SIZES,
    """
    SELECT k AS size, n_components,
           (SELECT count(*) FROM sizes WHERE size >= k) AS n_components_kept,
           (SELECT count(*) FROM labels WHERE size >= k) AS n_vertices_kept
    FROM (SELECT size AS k, count(*) AS n_components FROM sizes GROUP BY size)""",
)

COMPONENT_PROFILES = build_query(
    STORED_SOURCE,
    COMPONENTS,
    """
    SELECT component_id, size AS n_vertices, (sum(out_degree) OVER whole)::BIGINT AS n_edges,
           min(year) OVER whole AS first_year, max(year) OVER whole AS last_year,
           paper_id AS hub_id, title AS hub_title, degree AS hub_degree
    FROM labels JOIN degrees USING (vid) JOIN vertices USING (vid) WHERE size > 1
    WINDOW whole AS (PARTITION BY component_id)
    QUALIFY row_number() OVER (PARTITION BY component_id ORDER BY degree DESC, vid) = 1""",
)

FILTERED_GRAPH_COMPONENTS = build_query(
    STORED_SOURCE,
    GRAPH,
    "kept AS (SELECT vid FROM degrees WHERE degree >= 5)",
    components(
        "labels",
        "FROM kept",
        "SELECT src, dst FROM edges WHERE src IN (FROM kept) AND dst IN (FROM kept)",
    ),
    "SELECT * FROM labels",
)

COMPONENT_GROWTH = build_query(
    STORED_SOURCE,
    CITATIONS,
    """cutoffs AS (SELECT unnest([1980, 1990, 2000, 2010, 2020])::BIGINT AS k),
    members AS MATERIALIZED (
        SELECT k AS cutoff, id, k || ':' || id AS vid FROM years JOIN cutoffs ON year <= k),
    cited AS MATERIALIZED (
        SELECT s.cutoff, s.vid AS a, d.vid AS b
        FROM citations JOIN members s ON s.id = src
        JOIN members d ON d.id = dst AND d.cutoff = s.cutoff)""",
    components("labels", "SELECT vid FROM members", "SELECT a, b FROM cited"),
    """SELECT k AS cutoff_year, count(vid) AS n_papers,
              (SELECT count(*) FROM cited WHERE cited.cutoff = k) AS n_citations,
              count(DISTINCT component_id) AS n_components, coalesce(max(size), 0) AS largest_size
       FROM cutoffs LEFT JOIN (members JOIN labels USING (vid)) ON cutoff = k GROUP BY k""",
)

UPDATE_COMPONENTS = build_query(
    RECORDS,
    "source AS (SELECT id, year, refs FROM papers UNION ALL SELECT id, year, refs FROM records)",
    CITATIONS,
    components("later", "FROM ids", "FROM citations"),
    components(
        "earlier",
        "SELECT id FROM papers WHERE id IS NOT NULL",
        """FROM (SELECT id, unnest(refs) AS ref FROM papers)
           WHERE id IS NOT NULL AND ref IN (SELECT id FROM papers)""",
    ),
    """SELECT vid AS paper_id, later.component_id, earlier.component_id AS old_component_id
       FROM later LEFT JOIN earlier USING (vid)""",
)
