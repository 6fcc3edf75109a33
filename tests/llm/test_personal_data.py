"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

from matchlytics.llm import queries
from matchlytics.llm.personal_data import find_personal_data, redact_personal_data
from tests.builders import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, read_sample_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_discovered_values(spark, texts, **options):
    rows = find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    return {
        (span.kind, texts[n][span.start : span.end])
        for n, spans in rows
        for span in spans
        if span.discovered
    }


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    parts = [
        *"..--  +@()a0",
        "1",
        "25",
        "256",
        "007",
        "4111",
        "1111 ",
        "😀",
        "é",
        "x@y.z",
        ".1",
        "1.2.3.4",
        "+44 20 ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(4000)]
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    spans_by_doc = {
        n: [span[:3] for span in spans if not span.discovered] for n, spans in rows
    }
    assert spans_by_doc == {
        n: find_reference_spans(text) for n, text in enumerate(texts)
    }
    assert {span[0] for spans in spans_by_doc.values() for span in spans} == set(
        REFERENCE_PATTERNS
    )


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    spark, either_join
):
    local_numbers = [f"(020) 555-01{n}0" for n in range(5)]
    texts = [
        f"{generate_text(n, 9)} ring me on +1 202 555 01{n:02d} {generate_text(-n, 9)}"
        for n in range(20)
    ]
    texts += [f"Please ring me on {number}." for number in local_numbers]
    texts += [f"Pager: {number}" for number in (*local_numbers, "77-0199")]
    texts += [f"Order number {9000 + n}-17 has shipped" for n in range(9)]
    assert collect_discovered_values(spark, texts) == {
        ("phone", number) for number in (*local_numbers, "77-0199")
    }


def test_common_word_is_not_learned_as_pattern(spark):
    texts = [f"the user{n}@example.com" for n in range(20)] + ["the 1999-2024"]
    assert collect_discovered_values(spark, texts) == {("email", "1999-2024")}
    assert collect_discovered_values(spark, [*texts, "the cat " * 3000]) == set()


def test_accepts_seeds_for_custom_pii_kind(spark):
    texts = [f"passport no. XA{n}00123" for n in range(7)]
    seeds = spark.createDataFrame(
        [("passport", f"XA{n}00123") for n in range(6)], "kind string, value string"
    )
    assert collect_discovered_values(spark, texts, seeds=seeds) == {
        ("passport", f"XA{n}00123") for n in range(7)
    }


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " 1",
        "x@" + "y." * 100_000 + "z",
        "10.0.0.1 and " * 20_000,
    ]
    span_counts_df = find_personal_data(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "size(spans)"
    )
    assert collect_sorted_rows(span_counts_df) == [(0, 0), (1, 0), (2, 1), (3, 20_000)]


def test_redaction_changes_only_pii_spans(spark, odd_docs, no_docs):
    pii_row = (9, "😀 a@example.com, 4111 1111 1111 1111 and +1 192.168.10.100!")
    redacted_df = redact_personal_data(
        odd_docs.union(documents(spark, [pii_row, pii_row]))
    )
    expected_df = documents(spark, [(9, "😀 <EMAIL>, <CARD> and <PHONE>!")] * 2)
    assert redacted_df.columns == odd_docs.columns and collect_sorted_rows(
        redacted_df
    ) == collect_sorted_rows(odd_docs.union(expected_df))
    assert redact_personal_data(no_docs).isEmpty()


def test_query_returns_spans_with_counts_and_checksum(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_three_seeds_find_all_access_tokens_without_false_positives(spark, large_dir):
    texts = read_sample_rows(large_dir, "documents", "doc_id", "text")
    token_pattern = re.compile(r'token = "(\w+)"', re.IGNORECASE)
    tokens = {
        (doc_id, *match.span(1)): match[1]
        for doc_id, text in texts
        for match in token_pattern.finditer(text)
    }
    seed_rows = [(value, "secret") for value in sorted(set(tokens.values()))[:3]]
    seeds = spark.createDataFrame(seed_rows, "value string, kind string")
    rows = find_personal_data(
        queries.read_table(spark, large_dir, "documents"), seeds
    ).collect()
    discovered = {
        (doc_id, s.start, s.end): s.kind
        for doc_id, spans in rows
        for s in spans
        if s.discovered
    }
    assert len(tokens) > 50 and discovered == dict.fromkeys(tokens, "secret")
