"""DuckDB reference queries for the `collection` jobs whose results can be expressed in SQL."""

from citeweave.plans.common_sql import (
    CITATIONS,
    CURRENT_CHANGES,
    GRAPH,
    RECORDS,
    STORED_SOURCE,
    build_query,
)

VALIDATE_PAPERS = build_query(
    """
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, id, title, year, refs FROM papers),
    listed AS MATERIALIZED (SELECT n, id, year, unnest(refs) AS ref FROM numbered),
    known AS MATERIALIZED (
        SELECT id, count(*) AS n_rows, min(year) AS year FROM papers WHERE id IS NOT NULL
        GROUP BY id)""",
    """
    SELECT *, (SELECT count(*) FROM papers) AS n_total FROM (
        SELECT 'null_id' AS rule, count(*) AS n_rows FROM papers WHERE id IS NULL
        UNION ALL SELECT 'null_title', count(*) FROM papers WHERE title IS NULL
        UNION ALL SELECT 'null_year', count(*) FROM papers WHERE year IS NULL
        UNION ALL SELECT 'repeated_id', count(*) FROM papers JOIN known USING (id) WHERE n_rows > 1
        UNION ALL SELECT 'null_reference', count(DISTINCT n) FROM listed WHERE ref IS NULL
        UNION ALL SELECT 'repeated_reference', count(DISTINCT n)
                  FROM (SELECT n FROM listed GROUP BY n, ref HAVING count(ref) > 1)
        UNION ALL SELECT 'self_reference', count(DISTINCT n) FROM listed WHERE ref = id
        UNION ALL SELECT 'absent_reference', count(DISTINCT n)
                  FROM listed ANTI JOIN known ON known.id = ref WHERE ref IS NOT NULL
        UNION ALL SELECT 'later_reference', count(DISTINCT n)
                  FROM listed JOIN known ON known.id = ref WHERE known.year > listed.year)""",
)

BUILD_GRAPH_TABLES = build_query(
    STORED_SOURCE,
    GRAPH,
    """
    SELECT vid, paper_id, title, year, out_degree AS n_edges FROM vertices
    JOIN degrees USING (vid)""",
)

MERGE_DELIVERY = build_query(
    RECORDS,
    """
    winners AS MATERIALIZED (
        SELECT id, title, year, refs,
               if(EXISTS (FROM papers WHERE papers.id = records.id), 'updated',
                   'inserted') AS action
        FROM records WHERE id IS NOT NULL
        UNION ALL
        SELECT id, title, year, refs, 'kept' FROM papers ANTI JOIN records USING (id)
        WHERE id IS NOT NULL),
    lists AS (
        SELECT id, list_sort(list_distinct(flatten(list(coalesce(refs, []))))) AS refs FROM winners
        GROUP BY id)""",
    """
    SELECT id, title, year, lists.refs, action FROM winners JOIN lists USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY title NULLS LAST, year NULLS LAST) = 1""",
)

APPLY_PAPER_CHANGES = build_query(
    STORED_SOURCE,
    CITATIONS,
    CURRENT_CHANGES,
    """
    changed AS MATERIALIZED (
        SELECT id, refs FROM papers ANTI JOIN current_changes USING (id)
        UNION ALL SELECT id, refs FROM current_changes WHERE op != 'delete'),
    later AS MATERIALIZED (
        SELECT DISTINCT * FROM (SELECT id AS src, unnest(refs) AS dst FROM changed)
        WHERE src != dst AND dst IN (SELECT id FROM changed))""",
    """
    SELECT src AS src_id, dst AS dst_id, 'added' AS action FROM (FROM later EXCEPT FROM citations)
    UNION ALL SELECT src, dst, 'removed' FROM (FROM citations EXCEPT FROM later)""",
)

REBUILD_ABSTRACTS = build_query(
    """
    documents AS MATERIALIZED (
        SELECT row_number() OVER () AS n, id, indexed_abstract AS doc FROM papers
        WHERE id IS NOT NULL AND json_valid(indexed_abstract)),
    indexes AS MATERIALIZED (
        SELECT n, id, (doc ->> 'IndexLength')::BIGINT AS n_words,
               from_json(doc -> 'InvertedIndex', '"MAP(VARCHAR, BIGINT[])"') AS positions
        FROM documents
        WHERE json_type(doc, 'IndexLength') IN ('BIGINT', 'UBIGINT')
            AND json_type(doc, 'InvertedIndex') = 'OBJECT'),
    claims AS (
        SELECT n, p, min(word) AS word FROM (
            SELECT n, n_words, entry.key AS word, unnest(entry.value) AS p
            FROM (SELECT n, n_words, unnest(map_entries(positions)) AS entry FROM indexes))
        WHERE p >= 0 AND p < n_words GROUP BY n, p)""",
    """
    SELECT DISTINCT id, coalesce(string_agg(word, ' ' ORDER BY p), '') AS abstract,
           greatest(n_words, 0) - count(p) AS n_gaps
    FROM indexes LEFT JOIN claims USING (n) GROUP BY n, id, n_words""",
)
