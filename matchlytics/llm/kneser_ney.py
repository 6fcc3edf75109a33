"""An interpolated Kneser-Ney model over within-word character n-grams (Chen and Goodman, 1998)."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matchlytics.llm.arrays import lengths_to_offsets, hash_tuples

WORD_BOUNDARY = ord(" ")
ALPHABET_SIZE = 1 << 16
CHUNK_CHARS = 1 << 19


@dataclass(frozen=True)
class NgramChunk:
    """Dictionary-encoded character n-grams from consecutive texts, or from part of one long text."""

    grams: np.ndarray
    """The code points of the distinct n-grams, one n-gram per column."""
    occurrences: np.ndarray
    """The column index into ``grams`` of each occurrence, in text order."""
    owners: np.ndarray
    """The index of the text that each occurrence belongs to."""

    def spelled(self) -> np.ndarray:
        return np.ascontiguousarray(self.grams.T).view(f"<U{len(self.grams)}").ravel()


def iter_char_ngrams(texts: Sequence[str], order: int) -> Iterator[NgramChunk]:
    """Yield one n-gram per letter and per word ending in ``texts``, in chunks of bounded size.

    Letters are lower-cased and all other characters are word separators. Contexts never include the previous word.
    """
    stream = " " * (order - 1) + " ".join(texts) + " "
    text_bounds = lengths_to_offsets([len(text) + 1 for text in texts])
    for start in range(0, int(text_bounds[-1]), CHUNK_CHARS):
        code_points = _normalise_code_points(
            stream[start : start + CHUNK_CHARS + order - 1]
        )
        in_word = code_points != WORD_BOUNDARY
        positions = np.flatnonzero(in_word[order - 1 :] | in_word[order - 2 : -1])
        rows = [code_points[offset:][positions] for offset in range(order)]
        for offset in reversed(range(order - 2)):
            rows[offset][rows[offset + 1] == WORD_BOUNDARY] = WORD_BOUNDARY
        encoded = pa.array(hash_tuples(rows, len(positions))).dictionary_encode()
        occurrences, unique_indices = encoded.indices.to_numpy().astype(
            np.intp
        ), np.empty(len(encoded.dictionary), np.intp)
        unique_indices[occurrences] = np.arange(len(positions))
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(positions, text_bounds - start)),
        )
        yield NgramChunk(
            np.stack([row[unique_indices] for row in rows]), occurrences, text_indices
        )


def _normalise_code_points(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lookup_table = np.full(int(code_points.max()) + 1, WORD_BOUNDARY, "<u4")
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table[code_points]


@dataclass(frozen=True)
class SortedHashArray:
    """A read-only map from 64-bit hashes to floats, using 12 bytes per entry and binary search for lookups."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: Sequence[tuple[np.ndarray, np.ndarray]]) -> SortedHashArray:
        keys, values = map(np.concatenate, zip(*parts))
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, query_keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == query_keys, self.values[indices], default)


@dataclass(frozen=True)
class KneserNeyModel:
    """Character model stored as discounted probabilities (``shares``) and backoff weights (``leftovers``).

    ``P(c | h) = shares[h c] + leftovers[h] * P(c | h[1:])``, with a uniform distribution as the base case.
    """

    shares: SortedHashArray
    leftovers: SortedHashArray

    @classmethod
    def from_counts(cls, counts: Mapping[str, int]) -> KneserNeyModel:
        """Build a model from raw counts for the highest-order n-grams and continuation counts for lower orders."""
        discounted_probs, backoff_weights = [], []
        for length in {len(gram) for gram in counts}:
            gram_strings = [gram for gram in counts if len(gram) == length]
            grams = np.array(gram_strings).view("<u4").reshape(-1, length).T
            gram_counts = np.array([counts[gram] for gram in gram_strings], float)
            contexts, context_indices = np.unique(
                hash_tuples(grams[:-1], len(gram_strings)), return_inverse=True
            )
            context_totals = np.bincount(context_indices, gram_counts)
            n1 = np.sum(gram_counts == 1) + 1
            n2 = np.sum(gram_counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            discounted_probs.append(
                (
                    hash_tuples(grams, len(gram_strings)),
                    (gram_counts - discount) / context_totals[context_indices],
                )
            )
            backoff_weights.append(
                (contexts, discount * np.bincount(context_indices) / context_totals)
            )
        return cls(
            SortedHashArray.of(discounted_probs), SortedHashArray.of(backoff_weights)
        )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of the last character in each column of ``grams``, given its context."""
        order, num_grams = grams.shape
        probs = np.full(num_grams, 1 / ALPHABET_SIZE)
        for start in reversed(range(order)):
            probs *= self.leftovers.get(hash_tuples(grams[start:-1], num_grams), 1)
            probs += self.shares.get(hash_tuples(grams[start:], num_grams), 0)
        return -np.log2(probs)
