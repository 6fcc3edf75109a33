import math
import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle

from matchlytics.llm import kneser_ney, queries
from matchlytics.llm.language import drop_unidentified, train_language_identifier
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)

SYLLABLES = {
    "aa": ("ba", "ko", "mi", "ten", "ru", "sha", "lo", "vik"),
    "bb": ("ba", "ko", "mé", "tan", "ri", "cha", "lu", "wek"),
    "cc": ("да", "но", "ми", "тер", "ку"),
}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(f"{lang}{n}", 5 + n % 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(120)
    ]
    return train_language_identifier(
        documents(spark, [*rows, (0, None, "aa"), (1, "ko", None), (2, "42", "digits")])
    )


def predict_languages(spark, identifier, *texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", identifier.identify().alias("verdict")
    )
    return [row.verdict for row in predictions_df.orderBy("doc_id").collect()]


def char_ngrams(text, order):
    padded_words = (
        " " * (order - 1) + word + " "
        for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [
        word[start : start + order]
        for word in padded_words
        for start in range(len(word) - order + 1)
    ]


def reference_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability directly from its recursive definition."""
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.mark.parametrize("order", [2, 4])
def test_cross_entropy_matches_reference_implementation(spark, order):
    training_text = generate_text("training", 200)
    text = "Bako, TENRU x9y é sha!"
    [prediction] = predict_languages(
        spark,
        train_language_identifier(
            documents(spark, [(1, training_text, "aa")]), order=order
        ),
        text,
    )
    counts = Counter(char_ngrams(training_text, order))
    bits = [
        -math.log2(reference_probability(counts, ngram))
        for ngram in char_ngrams(text, order)
    ]
    assert prediction.cross_entropy == pytest.approx(sum(bits) / len(bits), rel=1e-5)


def test_probabilities_sum_to_one_for_any_context(identifier):
    for context in ("   ", " ba", "ako", "qqq"):
        ngrams = np.array(
            [
                [*map(ord, context), code_point]
                for code_point in range(kneser_ney.ALPHABET_SIZE)
            ],
            "<u4",
        ).T
        assert (2 ** -identifier.models[0].bits(ngrams)).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_chunk_size_does_not_affect_ngrams(monkeypatch):
    texts = ["Ab cd", "", "?", "efghijkl m"]
    monkeypatch.setattr(kneser_ney, "CHUNK_CHARS", 3)
    chunks = list(kneser_ney.iter_char_ngrams(texts, 4))
    actual = [
        pair
        for chunk in chunks
        for pair in zip(chunk.owners, chunk.spelled()[chunk.occurrences])
    ]
    assert actual == [
        (index, ngram)
        for index, text in enumerate(texts)
        for ngram in char_ngrams(text, 4)
    ]


def test_accepts_known_languages_and_rejects_unknown_languages(spark, identifier):
    known = predict_languages(
        spark,
        identifier,
        *(generate_text("unseen", 40, syllables) for syllables in SYLLABLES.values()),
    )
    assert [(p.lang_pred, p.rejected, p.score > 0.9) for p in known] == [
        (lang, False, True) for lang in SYLLABLES
    ]
    unknown = predict_languages(
        spark,
        identifier,
        generate_text("foreign", 40, ("xq", "zzy", "pf", "thr")),
        "これは別の言語です。" * 5,
    )
    assert [(p.lang_pred in SYLLABLES, p.rejected) for p in unknown] == [
        (True, True)
    ] * 2


def test_prediction_uses_full_text_not_just_prefix(spark, identifier):
    [prediction] = predict_languages(
        spark,
        identifier,
        generate_text(1, 3000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 90_000, SYLLABLES["bb"]),
    )
    assert prediction.lang_pred == "bb"


def test_text_without_letters_is_undetermined(spark, identifier):
    assert (
        predict_languages(spark, identifier, None, "", "12 + 3 😀", "́")
        == [("und", 0.0, None, True)] * 4
    )


def test_filter_preserves_columns_and_duplicate_rows(identifier, odd_docs, no_docs):
    identified_df = drop_unidentified(odd_docs, identifier)
    assert identified_df.columns == odd_docs.columns
    assert collect_sorted_rows(identified_df, "doc_id") == [(None,), (4,), (5,), (5,)]
    assert drop_unidentified(no_docs, identifier).isEmpty()


def test_identifier_trained_without_labels_rejects_only_texts_without_letters(
    spark, odd_docs
):
    predictions = predict_languages(
        spark,
        train_language_identifier(odd_docs),
        *(text for _, text in EDGE_CASE_DOCUMENTS),
    )
    assert [(p.lang_pred, p.rejected) for p in predictions] == [("und", True)] * 3 + [
        ("und", False)
    ] * 5


def test_identifies_held_out_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert (
        len(rows) == len(labels) and np.mean([row.rejected for row in held_out]) < 0.01
    )


def test_identifier_unpickles_without_library_installed(identifier, tmp_path):
    script = "import pickle, sys; sys.modules['matchlytics'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(identifier),
        cwd=tmp_path,
        check=True,
    )
