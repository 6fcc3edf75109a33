import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlytics.llm import queries, tokens
from matchlytics.llm.bin_search import best_fit_decreasing, improve_packing
from matchlytics.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return tokens.TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_packed(pieces, rows, tokenizer, capacity):
    """Assert that pieces match the tokenized texts and sequences fit ``capacity``; return the sequence count."""
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, stop in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(0, stop - capacity)
            expected[
                doc_id,
                piece_index,
                start,
                stop - start,
                zlib.crc32(token_ids[start:stop]),
            ] += 1
    assert Counter(piece[:5] for piece in pieces) == expected
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


TEXT_PARTS = [
    *" \n\t\r\x0b\x1c\x85  　aZé×ß1.'_😀",
    "  ",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
    "é",
]


@hypothesis_settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_PARTS), max_size=30).map("".join), min_size=1
    )
)
def test_chunked_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    token_ids, lengths = encoder.encode(pa.array(texts))
    assert (token_ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        [*map(len, expected)],
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [51, 27, 26, 23, 23] * 60
    greedy_bins = best_fit_decreasing(sizes, 100)
    assert (
        len(greedy_bins) == 110 and len(improve_packing(greedy_bins, sizes, 100)) <= 95
    )


def test_local_search_closes_most_of_gap_to_lower_bound():
    sizes = random.Random(1).choices(range(200, 600), k=3000)
    greedy_bins = best_fit_decreasing(sizes, 1024)
    lower_bound = math.ceil(sum(sizes) / 1024)
    assert (
        len(improve_packing(greedy_bins, sizes, 1024)) - lower_bound
        < (len(greedy_bins) - lower_bound) / 2
    )


@given(st.lists(st.integers(1, 30), max_size=40))
def test_local_search_preserves_items_and_never_decreases_sum_of_squared_loads(sizes):
    initial_bins = [[item] for item in range(len(sizes))]
    loads = [
        sum(sizes[item] for item in items)
        for items in improve_packing(initial_bins, sizes, 30)
    ]
    assert sorted(sum(improve_packing(initial_bins, sizes, 30), [])) == list(
        range(len(sizes))
    )
    assert all(0 < load <= 30 for load in loads) and sum(x * x for x in loads) >= sum(
        s * s for s in sizes
    )
    assert len(loads) < 2 or sum(sorted(loads)[:2]) > 30


def test_repacks_underfilled_sequences_across_shards(spark, tokenizer):
    rows = [(n, generate_text(n, n % 17)) for n in range(600)]
    pieces = pack_documents(
        documents(spark, rows), capacity=128, shard_pieces=30
    ).collect()
    assert (
        assert_packed(pieces, rows, tokenizer, 128)
        <= math.ceil(sum(piece.length for piece in pieces) / 128) + 2
    )


def test_assemble_sequences_concatenates_token_ids_in_order(spark, tokenizer):
    pieces_df = pack_documents(
        documents(spark, [(1, "a b c d e"), (2, "f")]), capacity=4, keep_ids=True
    )
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(pieces_df).collect()
    ]
    assert sorted(map(tokenizer.decode, sequences)) == [" c d e#", "a bf#"]


def test_handles_edge_case_rows_and_empty_input(tokenizer, odd_docs, no_docs):
    assert_packed(
        pack_documents(odd_docs).collect(), EDGE_CASE_DOCUMENTS, tokenizer, 1024
    )
    assert pack_documents(no_docs).isEmpty()


def test_query_sequence_count_is_near_lower_bound(spark, sample_dir, tokenizer):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    num_sequences = assert_packed(
        pieces,
        read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        tokenizer,
        1024,
    )
    assert num_sequences <= 1.0025 * math.ceil(
        sum(piece.length for piece in pieces) / 1024
    )
