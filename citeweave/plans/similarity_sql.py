"""DuckDB reference queries for the `similarity` jobs, using brute-force pairwise comparison."""

from citeweave.plans.common_sql import (
    CITATIONS,
    PAPER_REFERENCES,
    STORED_SOURCE,
    build_query,
)

CO_CITED_PAIRS = build_query(
    STORED_SOURCE,
    CITATIONS,
    """
    counted AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY dst) AS n FROM citations)""",
    """
    SELECT a.dst AS paper_a, b.dst AS paper_b, count(*) AS n_together,
           count(*) / sqrt(a.n * b.n) AS similarity
    FROM counted a JOIN counted b USING (src) WHERE a.dst < b.dst GROUP BY a.dst, b.dst, a.n, b.n
    HAVING count(*) >= 3""",
)

SHARED_REFERENCE_PAIRS = build_query(
    STORED_SOURCE,
    CITATIONS,
    """
    counted AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM citations)""",
    """
    SELECT a.src AS paper_a, b.src AS paper_b, count(*) AS n_shared,
           count(*) / (a.n + b.n - count(*)) AS overlap
    FROM counted a JOIN counted b USING (dst) WHERE a.src < b.src GROUP BY a.src, b.src, a.n, b.n
    HAVING count(*) >= 3""",
)

SIMILAR_REFERENCE_LISTS = build_query(
    STORED_SOURCE,
    PAPER_REFERENCES,
    """
    listed AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY id) AS n
        FROM (SELECT DISTINCT id, ref FROM mentions WHERE ref != '')
        QUALIFY n >= 5)""",
    """
    SELECT a.id AS paper_a, b.id AS paper_b, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM listed a JOIN listed b USING (ref) WHERE a.id < b.id GROUP BY a.id, b.id, a.n, b.n
    HAVING similarity >= 0.5""",
)
