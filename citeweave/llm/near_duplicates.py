"""Near-duplicate detection with bottom-k sketches, verified against the full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Prefix filtering indexes each node under its rarest sketch values, just enough to share a posting
   list with every near duplicate. Boilerplate therefore does not produce long posting lists.
3. Nodes are grouped by leader, the most representative node in their posting lists, into blocks of
   bounded size. Each task compares a block's nodes with the leader and with each other, using
   sketch overlap, then estimated similarity, then exact verification.
4. Posting lists that still span multiple labels and multiple blocks are resolved by comparing
   blocks pairwise. An exact count of each node's unique shingles first prunes the nodes and block
   pairs that cannot reach the threshold.

Tasks emit merged labels, never pairs. The cost is linear for large groups of near duplicates or
templated texts. It stays quadratic, spread evenly across tiles, for a large group of documents that
recombine the same content without being connected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, first, mode, monotonically_increasing_id

from citeweave.llm.arrays import make_text_udf
from citeweave.llm.bottom_k import SKETCH_TYPE, JaccardSimilarity
from citeweave.llm.columns import document_key, unwrap_rows, text_or_empty, wrap_rows
from citeweave.operators.components import find_components
from citeweave.operators.joins import skew_join
from citeweave.operators.ranking import number_rows
from citeweave.storage.scratch import materialize, write_snapshot

# A block holds about `block_size` units. Each node counts as one unit per this many shingles.
SHINGLES_PER_UNIT = 1024
_UNITS = f"ceil(n_shingles / {SHINGLES_PER_UNIT})"


def _build_postings(nodes: DataFrame) -> DataFrame:
    """Build an inverted index of each node's rarest shared values: (value, node, n_shingles, n_own).

    Two sketches with `m` values in common still share one after each drops its `m - 1` most
    frequent values. `n_own` counts the values that appear in no other sketch.
    """
    sketch_values = nodes.selectExpr(
        "node",
        "n_shingles",
        "min_overlap",
        "size(sketch) AS n_values",
        "explode(sketch) AS value",
    )
    frequencies = sketch_values.groupBy("value").count().filter("count > 1")
    return (
        skew_join(sketch_values, frequencies, "value")
        .groupBy("node", "n_shingles", "min_overlap", "n_values")
        .agg(expr("sort_array(collect_list(struct(count, value))).value AS shared"))
        .filter("size(shared) >= min_overlap")
        .selectExpr(
            "explode(slice(shared, 1, int(size(shared) - min_overlap + 1))) AS value",
            "node",
            "n_shingles",
            "n_values - size(shared) AS n_own",
        )
    )


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Assign each node in a shared posting list a `leader`: its lists' node with the lowest `n_own`."""
    list_stats = postings.groupBy("value").agg(
        expr("min(struct(n_own, node)) AS best"), expr("count(1) AS size")
    )
    members = skew_join(postings, list_stats.filter("size > 1"), "value").groupBy(
        "node", "n_shingles"
    )
    return members.agg(expr("min(best).node AS leader"))


def _assign_random_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Add a `block` column by hashing each leader's nodes into blocks of about `block_size` units."""
    n_blocks = expr(f"ceil(sum({_UNITS}) / {block_size}) AS n_blocks")
    block_counts = members.groupBy("leader").agg(n_blocks)
    block = expr("xxhash64(leader, pmod(xxhash64(node), n_blocks))")
    return (
        skew_join(members, block_counts, "leader")
        .withColumn("block", block)
        .drop("n_blocks")
    )


def _merge_tile(
    similarity: JaccardSimilarity, across: bool, tile: pa.Table
) -> pa.Table:
    tile = tile.sort_by([("side", "ascending"), ("node", "ascending")])
    n_left = int(np.count_nonzero(tile["side"].to_numpy() == 0))
    merged_labels = similarity.connect(
        tile["text"].combine_chunks(),
        tile["label"].to_numpy(),
        n_left if across and n_left < len(tile) else None,
    )
    return tile.select(["tile", "side", "node", "label"]).append_column(
        "merged", pa.array(merged_labels)
    )


def _merge_tiles(
    tile_rows: DataFrame, similarity: JaccardSimilarity, across: bool
) -> DataFrame:
    """Add the `merged` label to rows of (tile, side, node, label, text), dropping the text.

    If `across` is set, a two-sided tile only compares nodes from opposite sides.
    """
    schema = tile_rows.selectExpr(
        "tile", "side", "node", "label", "label AS merged"
    ).schema
    return tile_rows.groupBy("tile").applyInArrow(
        lambda tile: _merge_tile(similarity, across, tile), schema.toNullable()
    )


def _label_blocks(candidates: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compare each block's nodes with their leader and each other. Returns (node, block, label)."""
    members = candidates.selectExpr("block AS tile", "1 AS side", "node", "text")
    leader_keys = candidates.selectExpr(
        "block AS tile", "0 AS side", "leader AS node"
    ).distinct()
    leaders = skew_join(leader_keys, candidates.select("node", "text"), "node")
    tile_rows = members.unionByName(leaders).withColumn("label", col("node"))
    merged = _merge_tiles(tile_rows, similarity, across=False).filter("side = 1")
    return merged.selectExpr("node", "tile AS block", "merged AS label")


def _unresolved_postings(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (value, node, label) for posting lists that span multiple labels and multiple blocks."""
    labelled_postings = postings.select("value", "node").join(labels, "node")
    is_unresolved = "min(label) != max(label) AND min(block) != max(block) AS is_open"
    unresolved_lists = (
        labelled_postings.groupBy("value").agg(expr(is_unresolved)).filter("is_open")
    )
    return skew_join(labelled_postings, unresolved_lists, "value", "left_semi").drop(
        "block"
    )


def _filter_by_overlap_bound(
    postings: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the nodes in `postings` that share enough shingles with the rest to reach the threshold.

    A node's overlap with all other nodes is an upper bound on its overlap with any one of them,
    which also bounds the set size of a match. Returns the candidate rows with their `label` and
    that bound as `max_partner_size`.
    """
    members = (
        postings.select("node", "label")
        .distinct()
        .join(candidates.drop("block"), "node")
    )
    shingle_sets = make_text_udf(similarity.whole_sets, "array<long>")(col("text"))
    members = materialize(members.withColumn("shingles", shingle_sets))
    by_shingle = members.selectExpr("node", "explode(shingles) AS shingle").groupBy(
        "shingle"
    )
    node_ranges = by_shingle.agg(expr("min(node) AS node"), expr("max(node) AS last"))
    unique_counts = node_ranges.filter("node = last").groupBy("node").count()
    n_shared = "(n_shingles - coalesce(count, 0))"
    min_percent = similarity.min_percent
    return (
        members.join(unique_counts, "node", "left")
        .filter(f"100 * {n_shared} >= {min_percent} * n_shingles")
        .withColumn(
            "max_partner_size",
            expr(f"{n_shared} * {100 + min_percent} DIV {min_percent} - n_shingles"),
        )
        .drop("shingles", "count")
    )


def _assign_sorted_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Add a `block` column that groups nodes by the attributes used to prune block pairs."""
    weight = f"shiftleft(1L, int(ceil(log2({_UNITS}))))"
    group_keys = ["leader", "label = leader", "n_shingles <= max_partner_size", weight]
    sort_keys = [*group_keys, "least(n_shingles, max_partner_size)", "node"]
    numbered = number_rows(members, list(map(expr, sort_keys)), "place").rows
    block = f"xxhash64({', '.join(group_keys)}, place * {weight} DIV {block_size})"
    return numbered.withColumn("block", expr(block))


def _tiles(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return a `tile` for each block or block pair that may contain a match within a posting list."""
    block_stats = materialize(
        postings.drop("label")
        .join(blocks, "node")
        .groupBy("value", "block")
        .agg(
            expr("if(min(label) = max(label), min(label), NULL) AS label"),
            expr("min(n_shingles) AS min_size"),
            expr("max(max_partner_size) AS max_partner_size"),
        )
    )
    # Blocks in a posting list's largest component are never paired with each other.
    mode_labels = block_stats.groupBy("value").agg(
        mode("label", deterministic=True).alias("usual")
    )
    minority_blocks = skew_join(block_stats, mode_labels, "value").filter(
        "(label = usual) IS NOT TRUE"
    )
    sides = minority_blocks.selectExpr("value", "struct(*) a"), block_stats.selectExpr(
        "value", "struct(*) b"
    )
    return (
        skew_join(*sides, "value")
        .filter("(a.label = b.label) IS NOT TRUE")
        .filter("a.min_size <= b.max_partner_size AND b.min_size <= a.max_partner_size")
        .selectExpr("sort_array(array_distinct(array(a.block, b.block))) AS tile")
        .distinct()
    )


def _link_blocks(
    blocks: DataFrame, tiles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compare the blocks of each tile. Returns (src, dst) edges between labels."""
    tile_blocks = tiles.selectExpr("tile", "posexplode(tile) AS (side, block)")
    tile_rows = skew_join(blocks, tile_blocks, "block").select(
        "tile", "side", "node", "label", "text"
    )
    merged = _merge_tiles(tile_rows, similarity, across=True).filter("label != merged")
    return materialize(merged.selectExpr("label AS src", "merged AS dst"))


def _links(
    docs: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity, block_size: int
) -> DataFrame:
    """Return (src, dst) edges whose connected components are the near-duplicate groups."""
    postings = materialize(_build_postings(nodes))
    assignments = _assign_random_blocks(
        materialize(_with_leaders(postings)), block_size
    )
    candidate_keys = assignments.join(nodes.select("node", "doc"), "node")
    with_text = skew_join(
        docs.select(document_key(), text_or_empty()), candidate_keys, "doc"
    ).drop("doc")
    candidates = materialize(with_text.dropDuplicates(["node"]))

    labels = materialize(_label_blocks(candidates, similarity))
    edges = labels.selectExpr("node AS src", "label AS dst")
    unresolved = write_snapshot(_unresolved_postings(postings, labels))
    if not unresolved.count:
        return edges
    eligible = write_snapshot(
        _filter_by_overlap_bound(unresolved.rows, candidates, similarity)
    )
    if not eligible.count:
        return edges
    blocks = _assign_sorted_blocks(eligible.rows, block_size)
    return edges.union(
        _link_blocks(blocks, _tiles(unresolved.rows, blocks), similarity)
    )


def _find_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity, block_size: int
) -> DataFrame:
    """Return (doc, n_shingles, first) for every row; `first` is the group's canonical `doc`."""
    sketch = make_text_udf(similarity.sketch, SKETCH_TYPE)(text_or_empty())
    sketches = materialize(
        docs.select(document_key(), sketch.alias("set")).select("doc", "set.*")
    )
    canonical_doc = expr("min(struct(doc.doc_id IS NULL, doc)).doc")
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "sketch", "min_overlap")
    ]
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(canonical_doc.alias("doc"), *sketch_aggs)
        .withColumn("node", monotonically_increasing_id())
    )
    edges = _links(docs, nodes, similarity, block_size)
    clusters = find_components(nodes.select("node"), edges).members.toDF(
        "node", "cluster"
    )
    members = nodes.select("node", "fingerprint", "doc").join(clusters, "node")
    with_canonical = skew_join(
        members, members.groupBy("cluster").agg(canonical_doc.alias("first")), "cluster"
    )
    return skew_join(
        sketches, with_canonical.select("fingerprint", "first"), "fingerprint", "left"
    ).selectExpr("doc", "n_shingles", "coalesce(first, doc) AS first")


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_size: int = 512,
) -> DataFrame:
    """Group near duplicates into connected components. `block_size` only affects task size.

    Returns (doc_id, n_shingles, component_id, kept) for every row: the size of its shingle set, the
    smallest id in its group, and whether it is the group's canonical document.

    A text that is null or has no words has an empty set and forms a singleton group. A null id is
    canonical only if the group has no non-null id, and the text hash breaks ties between equal ids.
    Rows with the same id and text get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    return _find_duplicate_groups(docs, similarity, block_size).selectExpr(
        "doc.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_size: int = 512,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group, preserving all columns."""
    canonical = (
        _find_duplicate_groups(docs, similarity, block_size)
        .filter("doc = first")
        .select("doc")
        .distinct()
    )
    distinct_docs = wrap_rows(docs, document_key()).dropDuplicates(["doc"])
    return unwrap_rows(distinct_docs.join(canonical, "doc"))
