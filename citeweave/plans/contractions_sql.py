"""DuckDB reference queries for the `contractions` jobs."""

from citeweave.plans.common_sql import (
    BYLINES,
    CITATIONS,
    STORED_SOURCE,
    VENUES,
    build_query,
)

YEAR_CITATION_GRAPH = build_query(
    STORED_SOURCE,
    CITATIONS,
    """
    SELECT s.year AS src_year, d.year AS dst_year, count(*) AS n_citations
    FROM citations JOIN years s ON s.id = src JOIN years d ON d.id = dst WHERE s.year != d.year
    GROUP BY ALL""",
)

VENUE_CITATION_GRAPH = build_query(
    STORED_SOURCE,
    CITATIONS,
    VENUES,
    """
    SELECT s.venue AS src_venue, d.venue AS dst_venue, count(*) AS n_citations,
           count(*) / sum(count(*)) OVER (PARTITION BY s.venue) AS share
    FROM citations JOIN venues s ON s.id = src JOIN venues d ON d.id = dst
    WHERE s.venue != d.venue GROUP BY s.venue, d.venue""",
)

FIELD_CITATION_GRAPH = build_query(
    STORED_SOURCE,
    CITATIONS,
    """
    shares AS MATERIALIZED (
        SELECT id, f.name AS field, max(f.w) / sum(max(f.w)) OVER (PARTITION BY id) AS share
        FROM (SELECT id, unnest(fos) AS f FROM papers)
        WHERE f.name IS NOT NULL AND isfinite(f.w) AND f.w > 0 GROUP BY id, f.name)""",
    """
    SELECT s.field AS src_field, d.field AS dst_field, count(*) AS n_citations,
           sum(s.share * d.share) AS flow
    FROM citations JOIN shares s ON s.id = src JOIN shares d ON d.id = dst GROUP BY ALL""",
)

AUTHOR_CITATION_GRAPH = build_query(
    STORED_SOURCE,
    CITATIONS,
    BYLINES,
    """
    SELECT s.author_id AS src_author, d.author_id AS dst_author, count(*) AS n_citations,
           count(DISTINCT dst) AS n_cited_papers
    FROM citations JOIN bylines s ON s.id = src JOIN bylines d ON d.id = dst
    WHERE s.author_id != d.author_id GROUP BY ALL""",
)
