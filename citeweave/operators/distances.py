"""Estimate the number of paper pairs within each hop count without an all-pairs search."""

from functools import partial

import numpy as np

from citeweave.operators.citations import CitationNetwork
from citeweave.operators.diffusion import DiffusionRule, compute_diffusion_totals


def _murmur3(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return both halves of the 128-bit MurmurHash3 of each long, matching `hll_sketch_agg`."""

    def fmix64(h: np.ndarray) -> np.ndarray:
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            h = (h ^ h >> 33) * factor
        return h ^ h >> 33

    key = values.astype(np.uint64) * 0x87C37B91114253D5
    initial_state = 9001 ^ 8
    h1 = ((key << 31 | key >> 33) * 0x4CF5AD432745937F ^ initial_state) + initial_state
    h1, h2 = fmix64(h1), fmix64(h1 + initial_state)
    return h1 + h2, h1 + 2 * h2


def _init_hll_sketches(sketch_bits: int, seeds: np.ndarray) -> np.ndarray:
    """Build an HLL sketch per seed: one hash half selects the register, the other sets its rank."""
    register_hash, rank_hash = _murmur3(seeds[:, 0])
    sketches = np.zeros((len(seeds), 1 << sketch_bits), np.uint8)
    sketches[np.arange(len(seeds)), register_hash % (1 << sketch_bits)] = (
        65 - np.frexp(rank_hash)[1]
    )
    return sketches


def _estimate_total_cardinality(sketches: np.ndarray) -> float:
    """Sum the estimated cardinalities (Ertl, "New cardinality estimation algorithms", 2017)."""
    n_registers = sketches.shape[1]
    zero_fraction = (sketches == 0).sum(axis=1, dtype=np.int32) / n_registers
    correction = sum(
        zero_fraction ** (2**k) * 2 ** (k - 1)
        for k in range(1, n_registers.bit_length() + 6)
    )
    mean = np.exp2(-sketches.astype(np.float32)).mean(axis=1)
    alpha = 0.7213 / (1 + 1.079 / n_registers)
    return float(np.rint(alpha * n_registers / (mean + correction)).sum())


def estimate_pairs_within_hops(
    network: CitationNetwork, max_hops: int, sketch_bits: int = 10
) -> list[int]:
    """Estimate the number of ordered node pairs within each distance from 0 to `max_hops`.

    Each node keeps a HyperLogLog sketch of its reachable nodes, and each iteration merges in the
    sketches of its neighbours (Boldi, Rosa and Vigna, "HyperANF", 2011). The standard error is at
    most 1.04 / sqrt(2^sketch_bits). The counts for 0 and 1 hops are exact.
    """
    rule = DiffusionRule(
        1 << sketch_bits,
        np.uint8,
        partial(_init_hll_sketches, sketch_bits),
        np.maximum,
        measure=_estimate_total_cardinality,
    )
    seeds = network.nodes.selectExpr("node", "array(node) AS seeds")
    counts = [network.n_papers, network.n_papers + 2 * network.links.count]
    for total in compute_diffusion_totals(network, seeds, rule, max_hops)[1:]:
        counts.append(max(counts[-1], round(total)))
    return counts[: max_hops + 1]
