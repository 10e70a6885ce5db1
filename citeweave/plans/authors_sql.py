"""DuckDB reference queries for the jobs in `authors`."""

from citeweave.plans.common_sql import (
    BYLINES,
    CITATIONS,
    STORED_SOURCE,
    components,
    build_query,
)

COAUTHOR_GRAPH = build_query(
    STORED_SOURCE,
    CITATIONS,
    BYLINES,
    """
    SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS n_papers,
           sum(1 / (k - 1)) AS strength,
           min(year) AS first_year, max(year) AS last_year
    FROM bylines a JOIN bylines b USING (id) JOIN years USING (id)
    JOIN (SELECT id, count(*) AS k FROM bylines GROUP BY id) USING (id)
    WHERE a.author_id < b.author_id GROUP BY ALL""",
)

COAUTHOR_COMPONENTS = build_query(
    STORED_SOURCE,
    BYLINES,
    components(
        "labels",
        "SELECT author_id FROM bylines",
        "SELECT a.author_id, b.author_id FROM bylines a JOIN bylines b USING (id)",
    ),
    """SELECT vid AS author_id, component_id AS network_id, size AS n_authors, n_papers
       FROM labels JOIN (
           SELECT component_id, count(DISTINCT id) AS n_papers FROM bylines
           JOIN labels ON vid = author_id GROUP BY ALL
       ) USING (component_id)""",
)

AUTHOR_IMPACT = build_query(
    STORED_SOURCE,
    CITATIONS,
    BYLINES,
    """
    works AS (
        SELECT w.author_id, count(src) AS n_received, count(own.id) AS n_own,
               row_number() OVER (PARTITION BY w.author_id ORDER BY count(src) DESC) AS place
        FROM bylines w LEFT JOIN citations ON dst = w.id
        LEFT JOIN bylines own ON own.id = src AND own.author_id = w.author_id
        GROUP BY w.author_id, w.id)""",
    """
    SELECT author_id, count(*) AS n_papers, sum(n_received)::BIGINT AS n_citations,
           sum(n_own)::BIGINT AS n_self_citations,
           count(*) FILTER (WHERE n_received >= place) AS h_index
    FROM works GROUP BY author_id""",
)

ORGANISATION_GRAPH = build_query(
    """
    affiliations AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY org) AS n FROM (
            SELECT DISTINCT id, lower(trim(author.org, ' ')) AS org
            FROM (SELECT id, unnest(authors) AS author FROM papers)
            WHERE id IS NOT NULL AND trim(author.org, ' ') != ''))""",
    """
    SELECT a.org AS org_a, b.org AS org_b, count(*) AS n_papers,
           count(*) / (a.n + b.n - count(*)) AS overlap
    FROM affiliations a JOIN affiliations b USING (id) WHERE a.org < b.org
    GROUP BY a.org, b.org, a.n, b.n""",
)
