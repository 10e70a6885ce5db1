"""Topic clustering: k-means with cosine distance on each paper's hashed, IDF-weighted words."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from citeweave.learning.features import paper_words
from citeweave.operators.citations import distinct_values, paper_ids
from citeweave.storage.scratch import materialize, write_snapshot

# Every word is hashed to one of this many dimensions. The model is a dense vector per topic.
N_DIMENSIONS = 1 << 16

# Hash words into a million terms first, to bound the array size even for heavily duplicated ids.
_TERM_HASH_SQL = "pmod(hash(value), 1000000)"
# The feature index that `HashingTF` assigns to a term.
_DIMENSION_SQL = f"pmod(hash(term), {N_DIMENSIONS}) AS dimension"

N_TOP_WORDS = 10

# Keep partitions large, since each one sends partial sums for all centroids in every iteration.
PAPERS_PER_PARTITION = 200_000
MIN_PARTITIONS = 8


@dataclass(frozen=True)
class Topics:
    """Topic assignments as (paper_id, topic), and the highest-weight words of each topic."""

    assignments: DataFrame
    leading_words: dict[int, list[str]]


def _build_word_vectors(paper_terms: DataFrame, n_papers: int) -> DataFrame:
    """Build and materialize IDF-weighted (paper_id, features) vectors from (paper_id, terms)."""
    term_counts = (
        paper_terms.selectExpr("explode(terms) AS term")
        .groupBy(expr(_DIMENSION_SQL))
        .count()
        .toArrow()
    )
    # Cosine distance is undefined for zero vectors, so even a word in every paper has weight > 0.
    doc_freq = np.minimum(term_counts["count"].to_numpy(), n_papers)
    idf_weights = np.zeros(N_DIMENSIONS)
    idf_weights[term_counts["dimension"].to_numpy()] = np.log((n_papers + 1) / doc_freq)
    hasher = HashingTF(
        numFeatures=N_DIMENSIONS, binary=True, inputCol="terms", outputCol="counts"
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf_weights), inputCol="counts", outputCol="features"
    )
    return materialize(
        scaler.transform(hasher.transform(paper_terms)).select("paper_id", "features")
    )


def _fit_kmeans(
    vectors: DataFrame, n_papers: int, n_topics: int, seed: int
) -> KMeansModel:
    """Fit k-means with fixed partitioning and row order, since initialization depends on both."""
    n_partitions = max(MIN_PARTITIONS, n_papers // PAPERS_PER_PARTITION)
    ordered = vectors.repartition(n_partitions, "paper_id").sortWithinPartitions(
        "paper_id"
    )
    return KMeans(k=n_topics, distanceMeasure="cosine", maxIter=20, seed=seed).fit(
        ordered
    )


def _get_top_words(
    centroids: list[np.ndarray], words: DataFrame
) -> dict[int, list[str]]:
    """Return the most frequent word hashed to each of a centroid's highest-weight dimensions."""
    top_dimensions = [
        [
            int(index)
            for index in np.argsort(-centroid)[:N_TOP_WORDS]
            if centroid[index] > 0
        ]
        for centroid in centroids
    ]
    dimensions_sql = ", ".join(
        str(index) for indexes in top_dimensions for index in indexes
    )
    hashed_words = words.selectExpr("value", f"{_TERM_HASH_SQL} AS term").selectExpr(
        "value", _DIMENSION_SQL
    )
    word_counts = (
        hashed_words.filter(f"dimension IN ({dimensions_sql})")
        .groupBy("dimension", "value")
        .count()
    )
    word_by_dimension = dict(
        word_counts.groupBy("dimension")
        .agg(expr("min_by(value, (-count, value))"))
        .collect()
    )
    return {
        topic: [word_by_dimension[index] for index in indexes]
        for topic, indexes in enumerate(top_dimensions)
    }


def find_topics(papers: DataFrame, n_topics: int, seed: int = 0) -> Topics:
    """Cluster papers by the words in their title, keywords and abstract.

    Papers with no words are distributed evenly across topics by hashing their id.
    """
    ids = paper_ids(papers)
    fallback_topic = expr(f"pmod(xxhash64(paper_id), {n_topics})")
    word_arrays, exploded_words = distinct_values(papers, paper_words())
    paper_terms = write_snapshot(
        word_arrays.selectExpr(
            "paper_id", f"transform(values, value -> {_TERM_HASH_SQL}) AS terms"
        )
        .union(
            exploded_words.groupBy("paper_id").agg(
                expr(f"collect_set({_TERM_HASH_SQL})")
            )
        )
        .filter("size(terms) > 0")
    )
    if not paper_terms.count:
        return Topics(ids.withColumn("topic", fallback_topic), {})

    vectors = _build_word_vectors(paper_terms.rows, paper_terms.count)
    model = _fit_kmeans(vectors, paper_terms.count, n_topics, seed)
    assignments = ids.join(model.transform(vectors), "paper_id", "left").select(
        "paper_id", coalesce("prediction", fallback_topic).alias("topic")
    )
    words = word_arrays.selectExpr("explode(values) AS value").union(
        exploded_words.select("value")
    )
    return Topics(assignments, _get_top_words(model.clusterCenters(), words))
