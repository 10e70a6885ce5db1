"""Common table expressions (CTEs) shared by the jobs' DuckDB reference queries.

They read from `source(id, title, year, refs, ...)`, defined by `STORED_SOURCE` or
`DELIVERY_SOURCE`.
"""


def build_query(*parts: str) -> str:
    """Build a query from a sequence of CTEs followed by the final SELECT."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def vid(expr: str) -> str:
    """Return SQL that hashes a string expression's UTF-16 code units into a 32-bit vertex id."""
    return f"""((list_reduce(
        list_prepend(0::BIGINT, flatten(list_transform(
            list_transform(range(1, length({expr}) + 1), lambda i: unicode(({expr})[i])::BIGINT),
            lambda c: if(c < 65536, [c], [55296 + (c - 65536) // 1024,
                56320 + (c - 65536) % 1024])))),
        lambda h, unit: (31 * h + unit) % 4294967296) + 2147483648) % 4294967296 - 2147483648)"""


def label(title: str) -> str:
    """Return SQL that strips everything but ASCII letters, digits and whitespace from a title."""
    return rf"regexp_replace({title}, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')"


def components(name: str, vertices_sql: str, edges_sql: str) -> str:
    """Return CTEs that compute connected components as `name(vid, component_id, size)`."""
    return f"""
    {name}_links(a, b) AS MATERIALIZED (
        SELECT a, b FROM ({edges_sql}) e(a, b) UNION SELECT b, a FROM ({edges_sql}) e(a, b)),
    {name}_search(vid, component_id) USING KEY (vid) AS (
        SELECT DISTINCT vid, vid FROM ({vertices_sql}) v(vid)
        UNION ALL
        SELECT l.b, min(sender.component_id)
        FROM {name}_search sender
        JOIN {name}_links l ON l.a = sender.vid
        JOIN recurring.{name}_search known ON known.vid = l.b
        WHERE sender.component_id < known.component_id
        GROUP BY l.b),
    {name} AS (SELECT *, count(*) OVER (PARTITION BY component_id) AS size FROM {name}_search)"""


STORED_SOURCE = "source AS (SELECT * FROM papers)"

RECORDS = """
    parsed_files AS MATERIALIZED (
        SELECT file_name, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
               THEN from_json(body, '[{
            "id": "VARCHAR", "title": "VARCHAR", "doi": "VARCHAR", "keywords": ["VARCHAR"],
            "n_citation": "BIGINT", "year": "BIGINT", "issn": "VARCHAR", "url": ["VARCHAR"],
            "abstract": "VARCHAR",
            "authors": [{"id": "VARCHAR", "name": "VARCHAR", "org": "VARCHAR"}],
            "doc_type": "VARCHAR",
            "v12_authors": [{"id": "BIGINT", "name": "VARCHAR", "org": "VARCHAR"}],
            "references": ["VARCHAR"], "v12_id": "BIGINT"}]') END END AS items
        FROM dump_files),
    records AS MATERIALIZED (
        SELECT * RENAME ("references" AS refs)
        FROM (SELECT file_name, item.*
            FROM (SELECT file_name, unnest(items) AS item FROM parsed_files)))"""

DELIVERY_SOURCE = f"{RECORDS}, source AS (SELECT * FROM records)"

PAPER_REFERENCES = """
    ids AS MATERIALIZED (SELECT DISTINCT id FROM source WHERE id IS NOT NULL),
    mentions AS MATERIALIZED (
        SELECT * FROM (SELECT id, unnest(refs) AS ref FROM source)
        WHERE id IS NOT NULL AND ref IS NOT NULL)"""

GRAPH = f"""{PAPER_REFERENCES},
    vertex_rows AS MATERIALIZED (
        SELECT {vid("id")} AS vid, id AS paper_id, title, year FROM source WHERE id IS NOT NULL),
    vertices AS MATERIALIZED (
        SELECT * FROM vertex_rows
        QUALIFY row_number() OVER (PARTITION BY vid ORDER BY paper_id, title NULLS LAST,
            year NULLS LAST) = 1),
    all_edges AS MATERIALIZED (SELECT {vid("id")} AS src, {vid("ref")} AS dst, ref FROM mentions),
    edges AS MATERIALIZED (
        SELECT src, dst, 'cites' AS relationship FROM all_edges WHERE ref IN (FROM ids)),
    degrees AS MATERIALIZED (
        SELECT *, in_degree + out_degree AS degree FROM (
            SELECT vid, (SELECT count(*) FROM edges WHERE dst = vid) AS in_degree,
                        (SELECT count(*) FROM edges WHERE src = vid) AS out_degree
            FROM vertices))"""

COMPONENTS = f"{GRAPH}, {components('labels', 'SELECT vid FROM vertices', 'SELECT src, dst FROM edges')}"

CITATIONS = f"""{PAPER_REFERENCES},
    citations AS MATERIALIZED (
        SELECT DISTINCT id AS src, ref AS dst FROM mentions WHERE ref != id AND ref IN (FROM ids)),
    neighbours AS MATERIALIZED (
        SELECT src, dst FROM citations UNION SELECT dst, src FROM citations),
    years AS (SELECT id, min(year) AS year FROM source WHERE id IS NOT NULL GROUP BY id)"""

BYLINES = """
    bylines AS MATERIALIZED (
        SELECT DISTINCT id, author.id AS author_id
        FROM (SELECT id, unnest(authors) AS author FROM source)
        WHERE id IS NOT NULL AND author.id != '')"""

VENUES = """
    venues AS (
        SELECT id, min(lower(trim(venue.raw, ' '))) AS venue FROM source
        WHERE id IS NOT NULL AND trim(venue.raw, ' ') != '' GROUP BY id)"""

CURRENT_CHANGES = """
    current_changes AS MATERIALIZED (
        SELECT * FROM paper_changes WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)"""
