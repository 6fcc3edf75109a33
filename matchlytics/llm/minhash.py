"""b-bit MinHash (Li and König, 2010): executor-side sketching, candidate filtering and exact verification."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlytics.llm.arrays import (
    lengths_to_offsets,
    factorize,
    hash_tuples,
    hash_words,
    to_list_array,
    concat_ranges,
    mix64,
    slice_by_text_bytes,
    slice_by_weight,
)

NUM_PERMUTATIONS = 256
BITS_PER_MINHASH = 2
MINHASHES_PER_WORD = 64 // BITS_PER_MINHASH
LOW_BITS_MASK = np.uint64(0x5555555555555555)
RANDOM_COLLISION_PROBABILITY = 2.0**-BITS_PER_MINHASH
# Maximum probability of missing a pair exactly at the threshold, for each of LSH banding and signature filtering.
FALSE_NEGATIVE_PROBABILITY = 5e-6
SHINGLE_BATCH_SIZE = 512
PAIR_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class MinHash:
    shingle_words: int
    threshold: float

    def __post_init__(self):
        if self.shingle_words < 1 or not 0.05 <= self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie between 0.05 and 1"
            )

    @property
    def band_rows(self) -> int:
        """The most rows per LSH band, and so the fewest false positives, within the false negative bound."""
        row_counts = range(1, NUM_PERMUTATIONS + 1)
        return max(
            rows
            for rows in row_counts
            if (1 - self.threshold**rows) ** (NUM_PERMUTATIONS // rows)
            <= FALSE_NEGATIVE_PROBABILITY
        )

    @property
    def least_estimate(self) -> float:
        """The cutoff for estimated similarity, from the lower binomial tail of a pair exactly at the threshold."""
        p_match = (
            RANDOM_COLLISION_PROBABILITY
            + (1 - RANDOM_COLLISION_PROBABILITY) * self.threshold
        )
        match_counts = range(NUM_PERMUTATIONS + 1)
        pmf = (
            math.comb(NUM_PERMUTATIONS, k)
            * p_match**k
            * (1 - p_match) ** (NUM_PERMUTATIONS - k)
            for k in match_counts
        )
        return _correct_for_collisions(
            sum(tail <= FALSE_NEGATIVE_PROBABILITY for tail in accumulate(pmf))
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text.

        A text with fewer than ``shingle_words`` words produces a single shingle, or none if it has no words.
        """
        width = self.shingle_words
        word_hashes, word_counts = hash_words(pc.ascii_lower(texts))
        offsets = lengths_to_offsets(np.maximum(word_counts, width))
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
        shingle_hashes = hash_tuples(
            (padded[lag : lag + offsets[-1]] for lag in range(width)), offsets[-1]
        )
        for start, length in zip(offsets.tolist(), word_counts.tolist()):
            shingles = np.sort(
                shingle_hashes[start : start + max(length - width + 1, min(length, 1))]
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's shingle count, shingle set fingerprint, LSH band keys and packed b-bit signature."""
        multipliers = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        for batch in slice_by_text_bytes(batches):
            shingle_sets = list(self.shingle_sets(batch["text"]))
            minhashes = np.stack(
                [_compute_minhashes(shingles, multipliers) for shingles in shingle_sets]
            ).astype(np.uint64)
            minhashes = mix64(
                minhashes << np.uint64(32)
                | np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
            )
            fingerprints = [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_shingles": np.array(
                        [len(shingles) for shingles in shingle_sets]
                    ),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "bands": _matrix_to_list_array(self._band_keys(minhashes)),
                    "signature": _matrix_to_list_array(_pack_low_bits(minhashes)),
                }
            )

    def _band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        rows_per_band = self.band_rows
        num_bands = NUM_PERMUTATIONS // rows_per_band
        return hash_tuples(
            (
                minhashes[:, row : num_bands * rows_per_band : rows_per_band]
                for row in range(rows_per_band)
            ),
            (len(minhashes), num_bands),
        )

    def screen(
        self, batches: Iterator[pa.RecordBatch], blocks: int
    ) -> Iterator[pa.RecordBatch]:
        """Filter candidate pairs by estimated similarity and emit exact comparison requests for those that pass.

        Each input row pairs its ``hosts`` (left side) with those of its ``guests`` (right side) that have a higher
        ``standing`` (priority). Nodes are partitioned by ``neighbourhood`` into ``blocks`` blocks, and a pair is
        assigned to the ``tile`` for its two blocks. Each output row requests one ``node`` in one tile and lists the
        ``partners`` to compare it with, so a text is sent to a tile once regardless of how many pairs it is in.
        """
        min_similarity = self.least_estimate
        for batch in batches:
            pair_counts = (
                batch["hosts"].value_lengths().to_numpy()
                * batch["guests"].value_lengths().to_numpy()
            )
            for chunk in slice_by_weight(batch, pair_counts, PAIR_BATCH_SIZE):
                left = chunk["hosts"].flatten()
                right = chunk["guests"].flatten()
                left_idx, right_idx = _cross_product_indices(
                    chunk["hosts"], chunk["guests"]
                )
                should_compare = (
                    left.field("standing").to_numpy()[left_idx]
                    < right.field("standing").to_numpy()[right_idx]
                )
                left_idx = left_idx[should_compare]
                right_idx = right_idx[should_compare]
                is_similar = (
                    estimate_similarity(
                        _signature_matrix(left)[left_idx],
                        _signature_matrix(right)[right_idx],
                    )
                    >= min_similarity
                )
                endpoints = (
                    _node_block_ids(left, blocks)[:, left_idx[is_similar]],
                    _node_block_ids(right, blocks)[:, right_idx[is_similar]],
                )
                yield from _build_comparison_requests(*endpoints, blocks).to_batches()

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's pairs by exact Jaccard similarity and return a spanning forest of the linked components.

        Union-find over the ``component`` labels skips pairs that are already connected.
        """
        shingle_sets = [
            shingles
            for batch in slice_by_text_bytes(tile.to_batches())
            for shingles in self.shingle_sets(batch["text"])
        ]
        codes, num_distinct = factorize(np.concatenate(shingle_sets))
        nodes = tile["node"].to_pylist()
        codes_by_node = {
            node: codes[start:stop]
            for node, (start, stop) in zip(
                nodes, pairwise(lengths_to_offsets([*map(len, shingle_sets)]))
            )
        }
        component_by_node = dict(zip(nodes, tile["component"].to_pylist()))
        parent = {label: label for label in component_by_node.values()}
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        in_left_set = np.zeros(num_distinct, bool)
        for left, partners in zip(nodes, tile["partners"]):
            in_left_set[codes_by_node[left]] = True
            for right in partners.values.to_numpy().tolist():
                pair_roots = _find_root(parent, component_by_node[left]), _find_root(
                    parent, component_by_node[right]
                )
                if pair_roots[0] != pair_roots[1]:
                    intersection_size = np.count_nonzero(
                        in_left_set.take(codes_by_node[right])
                    )
                    if denominator * intersection_size >= numerator * (
                        len(codes_by_node[left])
                        + len(codes_by_node[right])
                        - intersection_size
                    ):
                        parent[max(pair_roots)] = min(pair_roots)
            in_left_set[codes_by_node[left]] = False
        merged_labels = [label for label in parent if parent[label] != label]
        roots = [_find_root(parent, label) for label in merged_labels]
        return pa.table(
            {"a": pa.array(roots, pa.int64()), "b": pa.array(merged_labels, pa.int64())}
        )


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of packed signatures by counting matching b-bit MinHash values."""
    mismatches = left ^ right
    mismatches = (mismatches | mismatches >> np.uint64(1)) & LOW_BITS_MASK
    return _correct_for_collisions(
        NUM_PERMUTATIONS - np.bitwise_count(mismatches).sum(axis=1, dtype=np.int64)
    )


def _correct_for_collisions(num_matches):
    """Convert a match count to a Jaccard estimate, correcting for random collisions in the low b bits."""
    return (num_matches / NUM_PERMUTATIONS - RANDOM_COLLISION_PROBABILITY) / (
        1 - RANDOM_COLLISION_PROBABILITY
    )


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    minhashes = np.full(NUM_PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    values = shingles.astype(np.uint32)
    for start in range(0, len(values), SHINGLE_BATCH_SIZE):
        np.minimum(
            minhashes,
            (values[start : start + SHINGLE_BATCH_SIZE, None] * multipliers).min(
                axis=0
            ),
            out=minhashes,
        )
    return minhashes


def _pack_low_bits(minhashes: np.ndarray) -> np.ndarray:
    low_bits = (minhashes & np.uint64((1 << BITS_PER_MINHASH) - 1)).reshape(
        len(minhashes), -1, MINHASHES_PER_WORD
    )
    return np.bitwise_or.reduce(
        low_bits << np.arange(0, 64, BITS_PER_MINHASH, dtype=np.uint64), axis=2
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _signature_matrix(members: pa.StructArray) -> np.ndarray:
    return (
        members.field("signature")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(members), -1)
    )


def _cross_product_indices(
    left: pa.ListArray, right: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into the flattened lists for the row-wise Cartesian product of ``left`` and ``right``."""
    left_counts = left.value_lengths().to_numpy()
    right_counts = right.value_lengths().to_numpy()
    partner_counts = np.repeat(right_counts, left_counts)
    partner_offsets = np.repeat(lengths_to_offsets(right_counts)[:-1], left_counts)
    return np.repeat(np.arange(len(partner_counts)), partner_counts), concat_ranges(
        partner_offsets, partner_counts
    )


def _node_block_ids(members: pa.StructArray, blocks: int) -> np.ndarray:
    """Return a two-row array of the members' node IDs and block IDs."""
    return np.stack(
        [
            members.field("node").to_numpy(),
            members.field("neighbourhood").to_numpy() % blocks,
        ]
    )


def _build_comparison_requests(
    left_ids: np.ndarray, right_ids: np.ndarray, blocks: int
) -> pa.Table:
    (left_nodes, left_blocks), (right_nodes, right_blocks) = left_ids, right_ids
    tiles = np.minimum(left_blocks, right_blocks) * blocks + np.maximum(
        left_blocks, right_blocks
    )
    keys = ["tile", "node"]
    columns = ["tile", "node", "partners"]
    left_requests = (
        pa.table([tiles, left_nodes, right_nodes], columns)
        .group_by(keys, use_threads=False)
        .aggregate([("partners", "list")])
    )
    right_requests = (
        pa.table([tiles, right_nodes], keys)
        .group_by(keys, use_threads=False)
        .aggregate([])
    )
    empty_partners = to_list_array(
        np.empty(0, np.int64), np.zeros(len(right_requests) + 1, np.int32)
    )
    return pa.concat_tables(
        [
            left_requests.rename_columns(columns),
            right_requests.append_column("partners", empty_partners),
        ]
    )


def _find_root(parent: dict[int, int], label: int) -> int:
    while parent[label] != label:
        parent[label] = parent[parent[label]]
        label = parent[label]
    return label
