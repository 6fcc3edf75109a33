"""Encode texts as token ids with a ``tokenizers`` vocabulary."""

import codecs

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matchlytics.llm.arrays import (
    lengths_to_offsets,
    join_to_buffer,
    to_list_array,
    concat_ranges,
)

CHUNKS_PER_CALL = 2000
MAX_CACHE_BYTES = 16 << 20
PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+\z"

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest, in order, to code points from U+0100.
UNPRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
BYTE_TO_UNICODE = "".join(
    chr(256 + UNPRINTABLE_BYTES.index(b) if b in UNPRINTABLE_BYTES else b)
    for b in range(256)
)


class TextEncoder:
    """Caching encoder that returns the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across certain boundaries, such as a space that follows a letter. Texts
    are split at those boundaries and each chunk's ids are cached, so repeated words are not re-encoded. Texts
    are not split for other tokenizer types.
    """

    def __init__(self, definition: str):
        tokenizer = self._tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._may_cut = is_byte_level and tokenizer.normalizer is None
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the non-null ``texts`` and the token count of each text."""
        chunks, text_chunk_offsets = self._cut(texts)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._slots(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        id_offsets = self._ids.offsets.to_numpy()
        lengths = np.diff(id_offsets)[cache_indices]
        return self._ids.values.to_numpy()[
            concat_ranges(id_offsets[cache_indices], lengths)
        ], np.diff(lengths_to_offsets(lengths)[text_chunk_offsets])

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` into chunks. Also return the index of each text's first chunk, followed by the chunk count."""
        byte_lengths = pc.binary_length(texts).to_numpy()
        text_offsets = lengths_to_offsets(byte_lengths)
        buffer = join_to_buffer(texts)
        data = np.frombuffer(buffer, np.uint8)
        is_chunk_start = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            has_added_token = np.zeros(len(texts), bool)
            for token in self._added_tokens:
                has_added_token |= pc.match_substring(texts, token).to_numpy(
                    zero_copy_only=False
                )
            is_chunk_start[:-1] = _find_safe_split_points(data) & ~np.repeat(
                has_added_token, byte_lengths
            )
        is_chunk_start[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), buffer
        )
        return chunks, np.searchsorted(chunk_offsets, text_offsets)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _slots(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``chunks``, encoding and caching any misses first."""
        if self._chunks.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = (
            pc.match_substring_regex(chunks.take(misses), PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._may_cut
        )
        for indices, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_chunks),
        ):
            cache_indices[indices] = len(self._chunks) + np.arange(len(indices))
            batches = [
                chunks.take(indices[start : start + CHUNKS_PER_CALL])
                for start in range(0, len(indices), CHUNKS_PER_CALL)
            ]
            self._ids = pa.concat_arrays([self._ids, *map(encode, batches)])
            self._chunks = pa.concat_arrays([self._chunks, *batches])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the model. Each is already a single pre-token, so pre-tokenization is skipped."""
        byte_level_words = codecs.charmap_decode(
            join_to_buffer(words, ","), "strict", BYTE_TO_UNICODE
        )[0].split(",")
        ids, lengths = [], []
        for tokens in map(self._tokenizer.model.tokenize, byte_level_words):
            ids += [token.id for token in tokens]
            lengths.append(len(tokens))
        return to_list_array(np.array(ids, np.uint32), lengths_to_offsets(lengths))

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            chunks.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return to_list_array(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes where the byte-level regex starts a new pre-token regardless of earlier context."""
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # True at the last byte of a visible ASCII character or a two-byte character from U+00C0 up; neither is whitespace.
    is_visible = (data > ord(" ")) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split_point = np.zeros(len(data), bool)
    is_split_point[1:] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_split_point[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_split_point
