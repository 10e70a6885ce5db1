"""Tests that connected components uses bounded worker memory regardless of edge count."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeweave.operators import components


def chain_batches(n_edges: int, encode_ids=pa.array):
    for start in range(0, n_edges, 10_000):
        src = np.arange(start, start + 10_000)
        yield pa.record_batch(
            {
                "src": encode_ids(src),
                "dst": encode_ids(src + 1),
                "src_priority": src,
                "dst_priority": src + 1,
            }
        )


def test_chunk_byte_size_is_bounded_for_long_string_ids(monkeypatch):
    monkeypatch.setattr(
        components, "_merge_chunk", lambda edges: (len(edges), edges.nbytes)
    )
    batches = chain_batches(
        300_000, lambda ids: pc.utf8_lpad(pa.array(ids).cast("string"), 100)
    )
    n_edges, n_bytes = zip(
        *components._merge_batches(components.EDGES_PER_CHUNK, batches)
    )
    assert sum(n_edges) == 300_000 and max(n_bytes) < 12 << 20


def test_peak_memory_does_not_grow_with_edges_per_task():
    def measure_peak_memory(n_edges: int) -> int:
        tracemalloc.start()
        try:
            merged = components._merge_batches(
                components.EDGES_PER_CHUNK, chain_batches(n_edges)
            )
            assert sum(map(len, merged)) > n_edges
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(2_000_000) < 1.5 * measure_peak_memory(400_000)


def test_chunked_merge_in_single_task_does_not_split_component(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    chain = spark.range(150_000).selectExpr("id AS src", "id + 1 AS dst")
    assert components._contract_edges(chain, seed=0).figures["n_links"] > 0
    assert components.find_components(
        spark.range(150_001), chain
    ).sizes().collect() == [(0, 150_001)]
