import random
from collections import defaultdict

import pytest

from matchlytics.llm import queries, suffix_array
from matchlytics.llm.repeated_lines import remove_repeated_runs, find_repeated_runs
from matchlytics.scratch import Scratch
from tests.builders import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, documents, read_sample_rows


def common_prefix_length(left, right):
    return next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def brute_force_deduplicate(rows, min_lines=1, min_chars=20):
    seen_suffixes = defaultdict(list)
    for doc_id, text in sorted(rows):
        lines, deleted_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for offset, start_index in enumerate(nonblank_indices):
            suffix = [lines[index].strip() for index in nonblank_indices[offset:]]
            run_length = max(
                (
                    common_prefix_length(suffix, other)
                    for other in seen_suffixes[suffix[0]]
                ),
                default=0,
            )
            if (
                run_length >= min_lines
                and sum(map(len, suffix[:run_length])) >= min_chars
            ):
                deleted_indices.update(
                    range(start_index, nonblank_indices[offset + run_length - 1] + 1)
                )
            seen_suffixes[suffix[0]].append(suffix)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in deleted_indices
        )


def test_suffix_array_ranks_suffixes_and_finds_longest_previous_factors(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(suffix_array, "BLOCK_BITS", 3)
    monkeypatch.setattr(suffix_array, "FAN_IN_BITS", 3)
    rng = random.Random(2)
    sequences = [
        rng.choices([0, 1, 7], [5, 3, 1], k=rng.randint(1, 25)) for _ in range(60)
    ] + [[1] * 20]
    starts = [
        (seq_id, offset)
        for seq_id, symbols in enumerate(sequences)
        for offset in range(len(symbols))
    ]
    suffixes = [tuple(sequences[seq_id][offset:]) for seq_id, offset in starts]
    rows = [
        (seq_id, position, suffixes[position][0])
        for position, (seq_id, _) in enumerate(starts)
    ]
    symbols_df = spark.createDataFrame(
        rows, "sequence long, position long, symbol long"
    )
    with Scratch(spark) as scratch:
        ranked = collect_sorted_rows(
            suffix_array.SuffixArray.build(symbols_df, scratch).distinct_suffixes(),
            "rank",
            "position",
        )
        assert ranked == [
            (rank, suffixes.index(suffix))
            for rank, suffix in enumerate(sorted(set(suffixes)))
        ]
        expected_lengths = [
            max((common_prefix_length(s, other) for other in suffixes[:n]), default=0)
            for n, s in enumerate(suffixes)
        ]
        factors = collect_sorted_rows(
            suffix_array.longest_previous_factors(symbols_df, scratch)
        )
        assert factors == [
            (position, length)
            for position, length in enumerate(expected_lengths)
            if length
        ]


def test_short_line_is_removed_only_within_longer_repeated_run(spark):
    notice = "All rights are reserved."
    rows = [
        (1, f"Yes.\n{notice}\nBye."),
        (2, "Yes.\nSomething new"),
        (3, f"New\nYes.\n\n  {notice}\r\nOwn end\nBye."),
    ]
    deduplicated_df = find_repeated_runs(documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *rows[:2],
        (3, "New\nOwn end\nBye."),
    ]
    assert [row.runs for row in deduplicated_df.orderBy("doc_id").collect()] == [
        [],
        [],
        [(1, 3)],
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 9), (4, 0)])
def test_deduplication_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "bb", "cccc", " a ", "", "dddddddd", "e", "ff"]
    rows = [
        (n, "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randrange(14))))
        for n in range(120)
    ]
    deduplicated_df = find_repeated_runs(
        documents(spark, rng.sample(rows, len(rows))), min_lines, min_chars
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        brute_force_deduplicate(rows, min_lines, min_chars)
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        queries.deduplicated_lines(spark, sample_dir), "doc_id", "text"
    ) == list(brute_force_deduplicate(rows))


def test_preserves_edge_case_rows_and_drops_fully_duplicated_documents(
    spark, odd_docs, no_docs
):
    docs_df = odd_docs.union(
        documents(spark, [(6, LONG_TEXT), (7, f"{LONG_TEXT}\nmore")])
    )
    deduplicated_df = remove_repeated_runs(docs_df.selectExpr("*", "0L AS n_chars"))
    expected_df = odd_docs.union(documents(spark, [(7, "more")])).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    assert deduplicated_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        deduplicated_df
    ) == collect_sorted_rows(expected_df)
    assert remove_repeated_runs(no_docs).isEmpty()
