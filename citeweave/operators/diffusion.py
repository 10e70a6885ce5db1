"""Graph diffusion: iteratively combine each node's vector with those of its neighbours.

Sending a vector along every edge would shuffle many times the size of the graph. Instead, nodes are
partitioned into blocks of bounded size, and each task holds the vectors of one block. Blocks
exchange compressed packets in which one vector covers many edges: a source with many destinations
in the other block is sent once, and sources that share a destination are pre-aggregated. A hub
therefore costs about one vector per block in each direction.
"""

import io
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.operators.adjacency import with_loops
from citeweave.operators.citations import CitationNetwork
from citeweave.session import configured
from citeweave.storage.scratch import materialize, write_snapshot

# Maximum worker memory used by the vectors of one block and of one packet.
BLOCK_BYTES = 96 << 20
PACKET_BYTES = 4 << 20

# Minimum block size when splitting blocks only to increase parallelism.
MIN_BLOCK_NODES = 1000

# Routing tables between two blocks are built in groups of about this many edges.
LINKS_PER_PART = 250_000

_CLAIMING_TURNS = 8
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(PACKET_BYTES)}

# Packet kinds, in the order in which a block processes them.
_SEEDS, _VECTORS, _TOTALS, _ROUTE = range(4)
_PACKET = "block int, kind int, data binary"


@dataclass(frozen=True)
class DiffusionRule:
    """Defines how vectors of length `width` are initialised and propagated.

    Its functions take arrays with one row per node. `start` builds the initial vectors from seeds.
    After each step, `rescale` returns the vectors for the next step, and `measure` returns a metric
    that is summed over all nodes.
    """

    width: int
    dtype: type
    start: Callable[[np.ndarray], np.ndarray]
    combine: np.ufunc
    rescale: Callable[[np.ndarray], np.ndarray] | None = None
    measure: Callable[[np.ndarray], float] | None = None

    def rows_in(self, n_bytes: int) -> int:
        """Return the number of vectors that fit in `n_bytes`, with a minimum of one."""
        return max(1, n_bytes // (self.width * np.dtype(self.dtype).itemsize))


def _serialize_packet(block: int, kind: int, *arrays: np.ndarray) -> pa.RecordBatch:
    buffer = io.BytesIO()
    compressed = pa.BufferOutputStream()
    for array in arrays:
        np.save(buffer, array)
    with pa.CompressedOutputStream(compressed, "zstd") as stream:
        stream.write(buffer.getbuffer())
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "kind": pa.array([kind], pa.int32()),
            "data": [compressed.getvalue().to_pybytes()],
        }
    )


def _deserialize_packets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    for batch in batches:
        for packet in batch.to_pylist():
            data = pa.CompressedInputStream(
                pa.BufferReader(packet["data"]), "zstd"
            ).read()
            buffer, arrays = io.BytesIO(data), []
            while buffer.tell() < len(data):
                arrays.append(np.load(buffer))
            yield packet["block"], packet["kind"], arrays


def _serialize_seeds(nodes: pa.Table) -> pa.Table:
    seeds = nodes["seeds"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    return pa.table(
        _serialize_packet(
            nodes["block"][0].as_py(), _SEEDS, nodes["place"].to_numpy(), seeds
        )
    )


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    pairs = np.sort(left << 32 | right)
    return np.array(np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32), np.int32)


def _assign_edge_owners(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Assign each edge to an endpoint, `src` or `~dst`, so the owners form a small vertex cover.

    The neighbour of a degree-1 node is assigned all of its own edges, which may leave more nodes
    with degree 1. After a few iterations, the remaining edges go to their higher-degree endpoint.
    """
    owners = np.empty_like(src)
    unassigned = np.arange(len(src))
    for _ in range(_CLAIMING_TURNS):
        src_degree = np.bincount(src)[src]
        dst_degree = np.bincount(dst)[dst]
        prefers_src = src_degree >= dst_degree
        src_in_cover = np.isin(src, src[dst_degree == 1])
        dst_in_cover = np.isin(dst, dst[(src_degree == 1) & ~prefers_src])
        owners[unassigned] = np.where(
            np.where(src_in_cover == dst_in_cover, prefers_src, src_in_cover), src, ~dst
        )
        is_uncovered = ~(src_in_cover | dst_in_cover)
        src = src[is_uncovered]
        dst = dst[is_uncovered]
        unassigned = unassigned[is_uncovered]
    return owners


def _serialize_routes(rule: DiffusionRule, links: pa.Table) -> pa.Table:
    """Serialize a block pair's routing tables: sources to owner slots, slots to destinations."""
    block = links["block"][0].as_py()
    dst_block = np.array(links["to"][0].as_py())
    src = links["src"].to_numpy()
    dst = links["dst"].to_numpy()
    owners = _assign_edge_owners(src, dst)
    order = np.argsort(owners)
    chunk_size = rule.rows_in(PACKET_BYTES)
    routes = []
    for chunk in np.split(order, range(chunk_size, len(order), chunk_size)):
        slots = np.unique(owners[chunk], return_inverse=True)[1]
        gather_pairs = _distinct_pairs(slots, src[chunk])
        scatter_pairs = _distinct_pairs(dst[chunk], slots)
        routes.append(
            _serialize_packet(block, _ROUTE, dst_block, gather_pairs, scatter_pairs)
        )
    return pa.Table.from_batches(routes)


def _combine_by_key(
    rule: DiffusionRule, vectors: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted (key, row) pairs, return the distinct keys and the combined vector for each."""
    keys, rows = pairs[0], vectors[pairs[1]]
    rank = np.arange(len(keys)) - np.searchsorted(keys, keys)
    stride = 1
    while len(right_indices := np.flatnonzero(rank % (2 * stride) == stride)):
        rows[right_indices - stride] = rule.combine(
            rows[right_indices - stride], rows[right_indices]
        )
        stride *= 2
    return keys[rank == 0], rows[rank == 0]


@dataclass(frozen=True)
class _BlockLayout:
    """Partitioning of nodes into blocks: node `n` is in block `n % count` at index `n // count`."""

    rule: DiffusionRule
    n_nodes: int
    count: int

    def _pieces(self, rows: np.ndarray) -> list[np.ndarray]:
        chunk_size = self.rule.rows_in(PACKET_BYTES // 8)
        return np.split(rows, range(chunk_size, len(rows), chunk_size))

    def _finish(self, vectors: np.ndarray) -> float:
        total = 0.0
        for chunk in self._pieces(vectors):
            if self.rule.rescale:
                chunk[:] = self.rule.rescale(chunk)
            if self.rule.measure:
                total += self.rule.measure(chunk)
        return total

    def _receive(self, packets: Iterator) -> tuple[int, np.ndarray, list[float], list]:
        """Consume packets through the first route, if any. Returns (block, vectors, totals, routes)."""
        vectors, totals, routes = None, [], []
        for block, kind, arrays in packets:
            if vectors is None:
                block_size = len(range(block, self.n_nodes, self.count))
                vectors = np.zeros((block_size, self.rule.width), self.rule.dtype)
            if kind == _SEEDS:
                vectors[arrays[0]] = self.rule.start(arrays[1])
            elif kind == _VECTORS:
                indices, rows = _combine_by_key(self.rule, *arrays)
                vectors[indices] = self.rule.combine(vectors[indices], rows, out=rows)
            elif kind == _TOTALS:
                totals = [*arrays[0], self._finish(vectors)]
            else:
                routes.append((block, kind, arrays))
                break
        return block, vectors, totals, routes

    def relay(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Process one block's incoming packets and yield its outgoing packets."""
        packets = _deserialize_packets(batches)
        block, vectors, totals, routes = self._receive(packets)
        yield _serialize_packet(block, _TOTALS, np.array(totals))
        for _, _, (dst_block, gather_pairs, scatter_pairs) in itertools.chain(
            routes, packets
        ):
            yield _serialize_packet(
                int(dst_block),
                _VECTORS,
                _combine_by_key(self.rule, vectors, gather_pairs)[1],
                scatter_pairs,
            )

    def vectors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert one block's final packets to (node, vector) rows."""
        block, vectors, _, _ = self._receive(_deserialize_packets(batches))
        nodes = np.arange(block, self.n_nodes, self.count)
        for node_chunk, vector_chunk in zip(self._pieces(nodes), self._pieces(vectors)):
            offsets = np.arange(
                0, vector_chunk.size + 1, self.rule.width, dtype=np.int32
            )
            list_array = pa.ListArray.from_arrays(
                offsets, vector_chunk.astype(np.float32).ravel()
            )
            yield pa.record_batch({"node": node_chunk, "vector": list_array})

    def totals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert one block's final packets to (step, total) rows."""
        totals = np.array(self._receive(_deserialize_packets(batches))[2], np.float64)
        yield pa.record_batch({"step": np.arange(len(totals)), "total": totals})


def _plan_blocks(network: CitationNetwork, rule: DiffusionRule) -> _BlockLayout:
    n_cores = network.papers.sparkSession.sparkContext.defaultParallelism
    min_blocks = -(-network.n_papers // rule.rows_in(BLOCK_BYTES))
    n_blocks = max(1, min_blocks, min(n_cores, network.n_papers // MIN_BLOCK_NODES))
    return _BlockLayout(rule, network.n_papers, n_blocks)


def _diffuse(
    network: CitationNetwork,
    seeds: DataFrame,
    layout: _BlockLayout,
    n_steps: int,
    extract_result: Callable,
    schema: str,
) -> DataFrame:
    """Run the diffusion and materialize `extract_result` applied to each block's final packets."""
    spark = seeds.sparkSession
    rule = layout.rule
    n_blocks = layout.count
    if not network.n_papers:
        return spark.createDataFrame([], schema)
    n_parts = 1 + 2 * network.links.count // (n_blocks**2 * LINKS_PER_PART)
    links = with_loops(network.links.symmetric(), network.nodes).selectExpr(
        f"int(src % {n_blocks}) AS block",
        f"int(dst % {n_blocks}) AS to",
        f"pmod(hash(src), {n_parts}) AS part",
        f"src DIV {n_blocks} AS src",
        f"dst DIV {n_blocks} AS dst",
    )
    routes = write_snapshot(
        links.groupBy("block", "to", "part").applyInArrow(
            lambda group: _serialize_routes(rule, group), _PACKET
        )
    )
    packets = (
        seeds.selectExpr(
            f"int(node % {n_blocks}) AS block", f"node DIV {n_blocks} AS place", "seeds"
        )
        .withColumn("part", expr(f"place DIV {rule.rows_in(PACKET_BYTES)}"))
        .groupBy("block", "part")
        .applyInArrow(_serialize_seeds, _PACKET)
    )

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_blocks, "block").sortWithinPartitions("kind")

    for _ in range(n_steps):
        packets = partition_by_block(packets.union(routes.rows)).mapInArrow(
            layout.relay, _PACKET
        )
    with configured(spark, _SMALL_BATCHES):
        result = materialize(
            partition_by_block(packets).mapInArrow(extract_result, schema)
        )
    routes.discard()
    return result


def compute_diffusion_vectors(
    network: CitationNetwork, seeds: DataFrame, rule: DiffusionRule, n_steps: int
) -> DataFrame:
    """Return (node, vector) after `n_steps`, given a `seeds` array of longs for each `node`."""
    layout = _plan_blocks(network, rule)
    schema = "node long, vector array<float>"
    return _diffuse(network, seeds, layout, n_steps, layout.vectors, schema)


def compute_diffusion_totals(
    network: CitationNetwork, seeds: DataFrame, rule: DiffusionRule, n_steps: int
) -> list[float]:
    """Like `compute_diffusion_vectors`, but return the total of `rule.measure` after each step."""
    layout = _plan_blocks(network, rule)
    block_totals = _diffuse(
        network, seeds, layout, n_steps, layout.totals, "step long, total double"
    )
    totals = dict(block_totals.groupBy("step").sum("total").collect())
    return [totals.get(step, 0.0) for step in range(n_steps)]
