"""NumPy and Arrow helpers for code that runs on the executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 1_500_000

# The increment and the two multipliers of SplitMix64.
HASH_SEED = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into slices with a total weight of at most ``limit``. A row over the limit gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(batch):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield batch.slice(start, stop - start)
        start = stop


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their non-null ``text`` column to bound the size of derived arrays."""
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch["text"]).to_numpy(), limit
        )
        pa.default_memory_pool().release_unused()


def to_list_array(
    values: np.ndarray | pa.Array, offsets: Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sort_and_group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of 64-bit ``hashes`` as unsigned, and a mask of the group starts in sorted order.

    NumPy's sort is many times faster than an argsort or building a hash table. So the low bits of each hash are
    replaced with its index, and the few elements that this leaves out of order are corrected afterwards.
    """
    hashes, index_mask = hashes.view(np.uint64), np.uint64(
        (1 << len(hashes).bit_length()) - 1
    )
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    return order, run_start_mask(sorted_hashes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def factorize(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Encode 64-bit ``hashes`` as dense codes starting at 0. Return the codes and the number of distinct hashes."""
    order, is_group_start = sort_and_group_hashes(hashes)
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.cumsum(is_group_start) - 1
    return codes, np.count_nonzero(is_group_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def hash_tuples(
    components: Iterable[np.ndarray], shape: int | tuple[int, ...]
) -> np.ndarray:
    """Combine the equally shaped unsigned arrays ``components`` element-wise into order-sensitive 64-bit hashes."""
    hashes = np.full(shape, HASH_SEED)
    for component in components:
        hashes ^= component
        hashes *= MIX_MULTIPLIER_1
        hashes ^= hashes >> np.uint64(32)
    return hashes


def join_to_buffer(texts: pa.Array, separator: str = "") -> pa.Buffer:
    return pc.binary_join(
        to_list_array(texts.cast(pa.string()), [0, len(texts)]), separator
    )[0].as_buffer()


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split non-null ``texts`` on ASCII whitespace. Return a 64-bit hash per word and the word count per text.

    Words are read in eight-byte chunks. Each chunk is mixed with its distance from the end of the word, and
    the results are summed.
    """
    data = np.frombuffer(
        b"".join([b" ", join_to_buffer(texts, " "), b" " * 8]), np.uint8
    )
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * remaining_bytes).clip(min=0).view(np.uint64)
        return mix64(
            (uint64_windows[positions] << excess_bits)
            + remaining_bytes.view(np.uint64) * HASH_SEED
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return hashes, np.diff(np.searchsorted(starts, text_offsets))
