import math
import re
from collections import Counter

import pytest

from matchlytics.llm import queries
from matchlytics.llm.backoff import backoff_scores
from tests.builders import collect_sorted_rows
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", (text or "").lower())


def count_ngrams(text, order):
    words = split_words(text)
    ngrams = (
        tuple(words[end - n : end])
        for n in range(order + 1)
        for end in range(max(n, 1), len(words) + 1)
    )
    return Counter(ngrams)


def brute_force_scores(rows, corpus=None, order=3, penalty=0.4):
    corpus_counts = Counter()
    for _, text in rows if corpus is None else corpus:
        corpus_counts.update(count_ngrams(text, order))
    for doc_id, text in rows:
        doc_counts = count_ngrams(text if corpus is None else "", order)
        words = split_words(text)
        score, full_matches, oov_count = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram = full_ngram = tuple(words[max(0, end - order) : end])
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram = ngram[1:]
                score = score + math.log10(penalty)
            ngram_count = corpus_counts[ngram] - doc_counts[ngram] if ngram else 1
            score += math.log10(
                ngram_count / max(1, corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
            )
            full_matches = full_matches + (ngram == full_ngram)
            oov_count = oov_count + (not ngram)
        yield doc_id, len(words), score, full_matches, oov_count, (
            10 ** (-score / len(words)) if words else None
        )


def test_scores_match_hand_computed_example(spark):
    scores_df = backoff_scores(
        documents(spark, [(1, "A b d z")]), documents(spark, [(7, "a b c"), (8, "b d")])
    )
    # "a" is 1 of 5 words; "b" always follows "a"; "a b d" backs off to "b d", 1 of 2; "z" is out of vocabulary.
    probability = 1 / 5 * 1 * (0.4 * 1 / 2) * (0.4**3 / 5)
    assert_same_rows(
        collect_sorted_rows(scores_df),
        [(1, 4, math.log10(probability), 2, 1, probability**-0.25)],
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_brute_force_across_partitions(spark, order):
    rows = [(n, generate_text(n, n % 23, ("a", "b"))) for n in range(80)]
    scores_df = backoff_scores(documents(spark, rows).repartition(5), order=order)
    assert_same_rows(
        collect_sorted_rows(scores_df), list(brute_force_scores(rows, order=order))
    )


def test_query_uses_leave_one_out_scoring(spark, sample_dir):
    expected = brute_force_scores(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        collect_sorted_rows(queries.document_perplexities(spark, sample_dir)),
        list(expected),
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    assert_same_rows(
        collect_sorted_rows(backoff_scores(odd_docs)),
        list(brute_force_scores(EDGE_CASE_DOCUMENTS)),
    )
    assert_same_rows(
        collect_sorted_rows(backoff_scores(odd_docs, no_docs)),
        list(brute_force_scores(EDGE_CASE_DOCUMENTS, [])),
    )
    assert collect_sorted_rows(backoff_scores(documents(spark, [(1, None)]))) == [
        (1, 0, 0.0, 0, 0, None)
    ]
    assert backoff_scores(no_docs).isEmpty()
