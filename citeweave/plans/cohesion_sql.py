"""DuckDB reference queries for the jobs in `cohesion`."""

from citeweave.plans.common_sql import CITATIONS, STORED_SOURCE, build_query

_DEGREES = """
    degrees AS MATERIALIZED (
        SELECT id, count(dst) AS degree FROM ids LEFT JOIN neighbours ON src = id GROUP BY id)"""

TRIANGLE_COUNTS = build_query(
    STORED_SOURCE,
    CITATIONS,
    _DEGREES,
    """
    corners AS (
        SELECT a.src AS id, count(*) AS n FROM neighbours a
        JOIN neighbours b ON a.src = b.src AND a.dst < b.dst
        JOIN neighbours c ON c.src = a.dst AND c.dst = b.dst GROUP BY a.src)""",
    """
    SELECT id AS paper_id, degree AS n_neighbours, coalesce(n, 0) AS n_triangles,
           if(degree < 2, 0, coalesce(n, 0) / (degree * (degree - 1) / 2)) AS clustering
    FROM degrees LEFT JOIN corners USING (id)""",
)

DEGREE_CORE = build_query(
    STORED_SOURCE,
    CITATIONS,
    _DEGREES,
    """
    peeled(id, is_out) USING KEY (id) AS (
        SELECT id, true FROM degrees WHERE degree < 5
        UNION ALL
        SELECT dst, true
        FROM recurring.peeled gone JOIN neighbours ON src = gone.id JOIN degrees ON degrees.id = dst
        ANTI JOIN recurring.peeled known ON known.id = dst
        WHERE EXISTS (FROM peeled)
        GROUP BY dst, degree HAVING degree - count(*) < 5)""",
    """
    SELECT id AS paper_id, degree AS n_neighbours, count(*) AS n_core_neighbours FROM degrees
    JOIN neighbours ON src = id
    WHERE src NOT IN (SELECT id FROM peeled) AND dst NOT IN (SELECT id FROM peeled)
    GROUP BY id, degree""",
)

CITATION_CYCLES = build_query(
    STORED_SOURCE,
    CITATIONS,
    """
    reach(a, b) AS (SELECT src, dst FROM citations UNION SELECT a, dst FROM reach
        JOIN citations ON src = b)""",
    """
    SELECT there.a AS paper_id, min(there.b) AS group_id, count(*) AS size
    FROM reach there JOIN reach back ON back.a = there.b AND back.b = there.a GROUP BY there.a""",
)
