"""DuckDB reference queries for the exact values approximated by the jobs in `estimates`."""

from citeweave.plans.common_sql import (
    BYLINES,
    CITATIONS,
    STORED_SOURCE,
    VENUES,
    build_query,
)

APPROX_MOST_REFERENCED = """
    SELECT ref AS ref_id, count(*) AS n_references, (sum(count(*)) OVER ())::BIGINT AS n_total
    FROM (SELECT unnest(refs) AS ref FROM papers) WHERE ref IS NOT NULL
    GROUP BY ref QUALIFY n_references * 1000 >= n_total"""

EXACT_YEARLY_COUNTS = """
    SELECT if(grouping(year) = 1, 'all', coalesce(year::VARCHAR, 'unknown')) AS period,
           count(*) AS n_rows,
           count(DISTINCT id) AS n_papers,
           coalesce(len(list_distinct(flatten(list(refs)))), 0) AS n_cited,
           coalesce(len(list_distinct(flatten(list(list_transform(authors,
               lambda a: nullif(a.id, '')))))), 0) AS n_authors
    FROM papers WHERE id IS NOT NULL GROUP BY ROLLUP (year)"""

EXACT_VENUE_REACH = build_query(
    STORED_SOURCE,
    CITATIONS,
    BYLINES,
    VENUES,
    """
    SELECT venue, count(DISTINCT venues.id) AS n_papers, count(DISTINCT src) AS n_citing_papers,
           count(DISTINCT author_id) AS n_citing_authors
    FROM venues LEFT JOIN citations ON dst = venues.id LEFT JOIN bylines ON bylines.id = src
    GROUP BY venue""",
)
