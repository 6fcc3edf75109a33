import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matchlytics.llm import near_duplicates, queries
from matchlytics.llm.minhash import MinHash, estimate_similarity
from matchlytics.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.builders import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, documents, generate_text, read_sample_rows


def make_shingles(text, shingle_size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_clusters(rows, shingle_size):
    shingles = {doc_id: make_shingles(text, shingle_size) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        intersection_size = len(left & right)
        if intersection_size and 5 * intersection_size >= 4 * (
            len(left) + len(right) - intersection_size
        ):
            clusters.update(
                dict.fromkeys(merged := clusters[left_id] | clusters[right_id], merged)
            )
    return sorted(
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n])) for n in shingles
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_jaccard_threshold_is_exact(spark):
    rows = [
        (1, "a b c d e"),
        (2, "A  B\tC\nD"),
        (3, "p q r s"),
        (4, "p q r"),
        (5, "É"),
        (6, "é"),
    ]
    groups_df = near_duplicate_groups(documents(spark, rows), shingle_words=1)
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
    ]


def test_large_borderline_cluster_and_transitive_chain_match_brute_force(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_BLOCK", 40)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 9000)
    original = generate_text("crowd", 150)
    chain = [generate_text("chain", 120)]
    variants = [apply_random_edits(original, n % 7, n) for n in range(200)]
    # These fall below the similarity threshold with the original and only match the variants they derive from.
    distant_variants = [apply_random_edits(text, 1, text) for text in variants[5::7]]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], 2, step))
    texts = [
        *variants,
        *distant_variants,
        *chain,
        "too short",
        "TOO short",
        "too short too",
    ]
    rows = list(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    assert collect_sorted_rows(
        near_duplicate_groups(documents(spark, rows))
    ) == brute_force_clusters(rows, 5)


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_clusters(rows, 4)


@pytest.mark.parametrize(("shared", "own"), [(0, 50), (4, 2), (8, 1), (160, 20)])
def test_corrected_estimate_is_unbiased_and_similar_pairs_become_candidates(
    shared, own
):
    def build_sketches(side):
        tokens = [
            *(f"both{n}" for n in range(shared)),
            *(f"{side}{n}" for n in range(own)),
        ]
        texts = [
            " ".join(f"{token}-{pair_id}" for token in tokens)
            for pair_id in range(1500)
        ]
        sketches = pa.Table.from_batches(
            minhash.sketch([pa.record_batch({"doc": texts, "text": texts})])
        )
        return (
            np.array(sketches[column].to_pylist()).view(np.uint64)
            for column in ("signature", "bands")
        )

    minhash = MinHash(1, 0.8)
    similarity = shared / (shared + 2 * own)
    (left_signatures, left_bands), (right_signatures, right_bands) = build_sketches(
        "left"
    ), build_sketches("right")
    estimates = estimate_similarity(left_signatures, right_signatures)
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    if similarity >= 0.8:
        assert (
            estimates.min() >= minhash.least_estimate
            and (left_bands == right_bands).any(axis=1).all()
        )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    docs_df = odd_docs.union(
        documents(spark, [(6, apply_random_edits(LONG_TEXT, 500, "long"))])
    )
    assert collect_sorted_rows(
        near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"
    ) == [
        *(
            (doc_id, doc_id, True)
            for (doc_id,) in collect_sorted_rows(odd_docs, "doc_id")
        ),
        (6, 4, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_rows(
        deduplicated_df
    ) == collect_sorted_rows(odd_docs.distinct())
    assert drop_near_duplicates(no_docs).isEmpty()
