"""Pair generation and set similarity joins that split large groups across tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from citeweave.functions.signatures import (
    common_bit_count_sql,
    might_contain_sql,
    signature_agg_sql,
)
from citeweave.operators.joins import skew_join, with_both_ends, join_on_endpoint
from citeweave.operators.ranking import top_k_per_group
from citeweave.session import get_shuffle_partitions
from citeweave.storage.scratch import materialize

# Groups are split into blocks of about this many items. A task pairs only two blocks at a time.
BLOCK_SIZE = 128

_SIGNATURE_WORDS = 4


def pairs_within(
    members: DataFrame,
    anchors: str = "true",
    block_size: int = BLOCK_SIZE,
    keep: str = "true",
) -> DataFrame:
    """Generate item pairs (a < b) within each group from distinct (group, item) rows of any types.

    Use this when the pairs are the final result, or on groups that have already been filtered. The
    input is read twice, so it should be materialized. A pair is generated only if at least one
    `item` satisfies the `anchors` predicate. The symmetric `keep` predicate on items `x` and `y`
    filters pairs within the task that generates them. Returns (grp, group_size, a, b).
    """
    members = members.toDF("grp", "item").withColumn("is_anchor", expr(anchors))
    block_counts = (
        members.groupBy("grp")
        .agg(
            expr("count(1) AS group_size"),
            expr(f"ceil(count_if(is_anchor) / {block_size}) AS anchor_blocks"),
            expr(f"ceil(count_if(NOT is_anchor) / {block_size}) AS other_blocks"),
        )
        .filter("group_size > 1 AND anchor_blocks > 0")
    )
    # Anchors hash to blocks 0, 1, ... and are paired with every block. Other items hash to blocks
    # -1, -2, ... and are paired only with anchor blocks.
    block = "if(is_anchor, pmod(hash(item), anchor_blocks), -1 - pmod(hash(item), other_blocks))"
    paired_blocks = "sequence(if(is_anchor, -other_blocks, 0), anchor_blocks - 1)"
    replicated = (
        skew_join(members, block_counts, "grp")
        .selectExpr("*", f"{block} AS block", f"explode({paired_blocks}) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )
    # An explicit partition count stops Spark from coalescing small partitions that later fan out.
    block_pairs = (
        replicated.repartition(
            get_shuffle_partitions(members.sparkSession), "grp", "low", "high"
        )
        .groupBy("grp", "group_size", "low", "high")
        .agg(
            expr("collect_list(item) FILTER (WHERE block = low) AS lefts"),
            expr("collect_list(item) FILTER (WHERE block = high) AS rights"),
        )
    )
    return (
        block_pairs.selectExpr("*", "explode(lefts) AS x")
        .selectExpr("*", "explode(rights) AS y")
        .filter(f"({keep}) AND (low < high OR x < y)")
        .selectExpr("grp", "group_size", "least(x, y) AS a", "greatest(x, y) AS b")
    )


def assign_blocks(members: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Materialize (group, item) rows with a `block` number, null if the group fits in one block."""
    group_col, item_col = members.columns
    large_groups = members.groupBy(group_col).count().filter(f"count > {block_size}")
    block = f"pmod(hash({item_col}), ceil(count / {block_size})) AS block"
    return materialize(
        skew_join(members, large_groups, group_col, "left").selectExpr(
            group_col, item_col, block
        )
    )


def expand_edges_by_members(
    edges: DataFrame, members: DataFrame, end: str
) -> DataFrame:
    """Expand each edge to one row per member of an endpoint, given `members` from `assign_blocks`.

    Spark balances joins by input size and cannot anticipate that a few edges will fan out, so the
    edges of large groups are first repartitioned by block. The new column is `<end>_<item>`.
    """
    group_col, item_col, _ = members.columns
    small_group_edges = join_on_endpoint(
        edges, members.filter("block IS NULL").drop("block"), end
    )
    blocks = (
        members.filter("block IS NOT NULL")
        .groupBy(group_col, "block")
        .agg(expr(f"collect_list({item_col}) AS items"))
    )
    large_group_edges = (
        join_on_endpoint(edges, blocks, end)
        .repartition(
            get_shuffle_partitions(edges.sparkSession), *edges.columns, f"{end}_block"
        )
        .selectExpr(*edges.columns, f"explode({end}_items) AS {end}_{item_col}")
    )
    return small_group_edges.unionByName(large_group_edges)


def _with_frequency(members: DataFrame) -> DataFrame:
    """Return (item, element, frequency) for the elements shared by at least two items."""
    frequencies = (
        members.groupBy("element")
        .agg(expr("count(1) AS frequency"))
        .filter("frequency > 1")
    )
    return materialize(skew_join(members, frequencies, "element"))


def _build_item_summaries(
    members: DataFrame, shared: DataFrame, suffix_length: int
) -> DataFrame:
    """Materialize each item's suffix of most frequent elements (`tail`), `size` and `signature`.

    The signature covers the item's shared elements. `n_hidden` counts the hash collisions, that is,
    the elements that mapped to a bit that was already set.
    """
    suffix_elements = top_k_per_group(shared, ["item"], [desc("rarity")], suffix_length)
    suffixes = suffix_elements.groupBy("item").agg(
        expr("sort_array(collect_list(rarity)) AS tail")
    )
    n_set_bits = common_bit_count_sql("signature", "signature", _SIGNATURE_WORDS)
    signatures = (
        shared.groupBy("item")
        .agg(
            expr("count(1) AS n_shared"),
            expr(
                f"{signature_agg_sql('hash(element)', _SIGNATURE_WORDS)} AS signature"
            ),
        )
        .filter(f"n_shared > {suffix_length}")
        .selectExpr("item", "signature", f"n_shared - ({n_set_bits}) AS n_hidden")
    )
    sizes = members.groupBy("item").agg(expr("count(1) AS size"))
    return materialize(suffixes.join(signatures, "item").join(sizes, "item"))


def _with_probes(candidates: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add the `elements` of each pair's earlier-starting suffix, and the other `item` to probe."""
    a_is_earlier = "src_tail[0] < dst_tail[0]"
    return with_both_ends(
        candidates.toDF("src", "dst", "n_in_heads"), summaries
    ).selectExpr(
        "src AS a",
        "dst AS b",
        "src_size AS size_a",
        "dst_size AS size_b",
        "n_in_heads",
        f"if({a_is_earlier}, src_tail, dst_tail).element AS elements",
        f"if({a_is_earlier}, dst, src) AS item",
        f"if({a_is_earlier}, dst_signature, src_signature) AS signature",
    )


def find_overlapping_pairs(members: DataFrame, min_common: int) -> DataFrame:
    """Find all pairs of items that have at least `min_common` elements in common.

    `members` holds distinct (item, element) rows and should be materialized. This uses prefix
    filtering: with elements sorted by ascending frequency, an item's last `min_common` - 1 elements
    form its suffix. The first common element of a qualifying pair is in neither suffix, so suffixes,
    which hold the most frequent elements, generate no candidates. Pairs whose signatures rule out
    the required overlap are pruned as they are generated. The count is then completed by looking up
    the few elements of the suffix that starts earlier. Returns (a, b, n_common, size_a, size_b).
    """
    if min_common < 2:
        raise ValueError("min_common must be at least 2")
    members = members.toDF("item", "element")
    shared = _with_frequency(members).withColumn(
        "rarity", struct("frequency", "element")
    )
    summaries = _build_item_summaries(members, shared, min_common - 1)

    prefixes = skew_join(shared, summaries, "item").filter("rarity < tail[0]")
    prefixes = materialize(
        prefixes.selectExpr("element", "struct(item, n_hidden, signature) AS item")
    )
    n_common_bits = common_bit_count_sql("x.signature", "y.signature", _SIGNATURE_WORDS)
    candidates = (
        pairs_within(
            prefixes,
            keep=f"{n_common_bits} + least(x.n_hidden, y.n_hidden) >= {min_common}",
        )
        .groupBy(expr("a.item AS a"), expr("b.item AS b"))
        .count()
    )

    possible_matches = f"filter(elements, e -> {might_contain_sql('signature', 'hash(e)', _SIGNATURE_WORDS)})"
    probes = (
        _with_probes(candidates, summaries)
        .filter(f"n_in_heads + size({possible_matches}) >= {min_common}")
        .selectExpr("*", "explode(elements) AS element")
    )
    return (
        skew_join(probes, shared, ["item", "element"], "left")
        .groupBy("a", "b", "size_a", "size_b", "n_in_heads")
        .agg(expr("n_in_heads + count(frequency) AS n_common"))
        .filter(f"n_common >= {min_common}")
        .select("a", "b", "n_common", "size_a", "size_b")
    )


def find_similar_pairs(
    members: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of items with a Jaccard similarity of at least `min_similarity`.

    `members` holds distinct (item, element) rows and should be materialized. Items with fewer than
    `min_size` elements are ignored. This uses the prefix and positional filters of Xiao et al.,
    "Efficient similarity joins for near duplicate detection" (2008), which have no false negatives:
    starting at their rarest common element, both items must have enough elements remaining to reach
    the required overlap, so frequent elements rarely generate candidates. Returns (a, b,
    similarity).
    """
    members = members.toDF("item", "element")
    sizes = (
        members.groupBy("item")
        .agg(expr("count(1) AS size"))
        .filter(f"size >= {min_size}")
    )
    shared = _with_frequency(skew_join(members, sizes, "item"))
    # Relax the threshold slightly: extra candidates are fine, but rounding must never drop a pair.
    threshold = f"{min_similarity * (1 - 1e-9)!r}D"

    # Elements of equal frequency share a position, so the window runs over a histogram instead of
    # the full sets.
    histogram = shared.groupBy("item", "size", "frequency").agg(
        expr("count(1) AS n_elements")
    )
    n_remaining = F.sum("n_elements").over(
        Window.partitionBy("item").orderBy(desc("frequency"))
    )
    positions = histogram.withColumn("n_left", n_remaining).filter(
        f"n_left >= {threshold} * size"
    )
    prefixes = materialize(skew_join(shared, positions, ["item", "size", "frequency"]))

    # The smaller item of a pair needs at least the overlap required with an item of equal size.
    can_be_smaller = f"item.n_left * (1 + {threshold}) >= {threshold} * 2 * item.size"
    candidates = (
        pairs_within(
            prefixes.selectExpr("element", "struct(item, size, n_left)"), can_be_smaller
        )
        .filter(
            f"least(a.n_left, b.n_left) * (1 + {threshold}) >= {threshold} * (a.size + b.size)"
        )
        .selectExpr("a.item AS a", "b.item AS b", "a.size + b.size AS n_both")
        .distinct()
    )
    elements = shared.select("item", "element")
    candidate_elements = skew_join(candidates, elements.toDF("a", "element"), "a")
    common_elements = skew_join(
        candidate_elements, elements.toDF("b", "element"), ["b", "element"]
    )
    scored_pairs = common_elements.groupBy("a", "b", "n_both").agg(
        expr("count(1) / (n_both - count(1)) AS similarity")
    )
    return scored_pairs.filter(col("similarity") >= min_similarity).drop("n_both")
