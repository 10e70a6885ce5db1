"""Community detection by label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.operators.adjacency import advance, neighbourhoods, with_loops
from citeweave.operators.citations import CitationNetwork
from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import write_snapshot


def propagate_labels(network: CitationNetwork, n_steps: int = 5) -> DataFrame:
    """Run `n_steps` of synchronous label propagation and count the nodes with each label.

    Every node starts with its own id as its label. At each step it takes the most frequent label
    among itself and its neighbours, with ties going to the smallest. Returns (node, label, size).
    """
    if n_steps < 1:
        raise ValueError("n_steps must be at least 1")
    edges_with_loops = with_loops(network.links.symmetric(), network.nodes)
    # All labels are distinct in the first step, so take the minimum without counting.
    state = write_snapshot(
        edges_with_loops.groupBy(expr("dst AS node")).agg(expr("min(src) AS label"))
    )

    with neighbourhoods(network) as edges:

        def update_labels(labels: DataFrame) -> DataFrame:
            label_counts = edges.follow(labels).groupBy("dst", "label").count()
            top_labels = label_counts.groupBy("dst").agg(
                expr("min(struct(-count AS deficit, label)) AS winner")
            )
            return top_labels.selectExpr("dst AS node", "winner.label")

        labels = advance(state, update_labels, n_steps - 1).rows
    sizes = labels.groupBy("label").agg(expr("count(1) AS size"))
    return skew_join(labels, sizes, "label").select("node", "label", "size")
