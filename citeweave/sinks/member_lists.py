"""Documents of the form [{<group key>: ..., papers: [...]}], for groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
)

from citeweave.operators.components import paginate_members
from citeweave.operators.joins import skew_join
from citeweave.sinks.documents import (
    Document,
    Layout,
    Section,
    write_document,
    write_json_array,
)

# Per-group aggregates that identify the first and last member of each list.
LIST_BOUNDS = ("min(paper_id) AS first_id", "max(paper_id) AS last_id")

_GROUP_OPENING = r'\{"\w+":(-?\d+),"papers":\['


def write_member_lists(
    path: str, members: DataFrame, group_key: str, layout: Layout = Layout.FILE
) -> Document:
    """Write distinct (group, paper ID) rows, optionally with precomputed `LIST_BOUNDS` columns.

    A skewed group can contain most of the dataset, so its full list is never built in memory. The
    single-file layout writes one member per line in sorted order, and a group's first and last
    lines also open and close its JSON object. The parts layout paginates large groups into
    multiple objects.
    """
    members = members.toDF("grp", "paper_id", *members.columns[2:])
    if Layout(layout) is Layout.PARTS:
        pages = paginate_members(members.selectExpr("grp AS component_id", "paper_id"))
        return write_json_array(
            path, pages.drop("page").toDF(group_key, "papers"), layout
        )
    if "first_id" not in members.columns:
        members = skew_join(
            members, members.groupBy("grp").agg(*map(expr, LIST_BOUNDS)), "grp"
        )

    def json_expr(column: str) -> str:
        return f"regexp_extract(to_json(array({column})), '(?s).(.*).', 1)"

    lines = members.orderBy("grp", "paper_id").selectExpr(f"""concat(
        ',',
        if(paper_id = first_id, concat('{{"{group_key}":', {json_expr("grp")}, ',"papers":['), ''),
        {json_expr("paper_id")},
        if(paper_id = last_id, ']}}', ''))""")
    return write_document(path, [Section("[\n", lines, ",")], "]\n")


def read_member_lists(document: Document) -> DataFrame:
    """Read member lists with numeric group IDs as (grp, paper_id), scanning blocks in parallel.

    Each line belongs to the most recently opened group, so group IDs are forward-filled within each
    file block. Groups that carry over from an earlier block are resolved from one row per block.
    """
    lines = document.spark.read.text(document.location).select(
        "_metadata.file_name",
        expr("_metadata.file_block_start AS block"),
        monotonically_increasing_id().alias("line"),
        regexp_extract("value", rf"\A,?{_GROUP_OPENING}", 1).alias("opened"),
        regexp_replace("value", rf"\A,?({_GROUP_OPENING})?|\]\}}\z", "").alias("ids"),
    )
    lines = lines.withColumn("opened", expr("bigint(nullif(opened, ''))"))
    previous_group_expr = (
        "lag(last) IGNORE NULLS OVER (PARTITION BY file_name ORDER BY block)"
    )
    blocks = (
        lines.groupBy("file_name", "block")
        .agg(expr("max_by(opened, line) FILTER (WHERE opened IS NOT NULL) AS last"))
        .selectExpr("file_name", "block", f"{previous_group_expr} AS inherited")
    )
    ffill_expr = (
        "last(opened) IGNORE NULLS OVER (PARTITION BY file_name, block ORDER BY line)"
    )
    return (
        lines.filter("ids NOT IN ('[', ']')")
        .withColumn("own", expr(ffill_expr))
        .join(blocks, ["file_name", "block"], "left")
        .selectExpr(
            "coalesce(own, inherited) AS grp",
            "explode(from_json('[' || ids || ']', 'array<string>', map('mode', 'FAILFAST')))"
            " AS paper_id",
        )
    )
