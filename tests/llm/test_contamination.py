"""The benchmark items here are made up, and their copies are altered on purpose."""

import random
import re
from itertools import combinations

import pytest

from matchlytics.llm import contamination, queries
from matchlytics.llm.contamination import SpacedSeeds, drop_contaminated, find_overlaps
from tests.builders import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, documents, generate_text, read_sample_rows


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def word_ngrams(words, length=13):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def test_tolerates_two_substitutions_but_not_three(spark):
    item = generate_text("item", 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    variants = (
        " ".join("other" if n in positions else word for n, word in enumerate(item))
        for positions in substitutions
    )
    docs_df = documents(
        spark,
        [(n, f"Two words, {variant.upper()}!") for n, variant in enumerate(variants)],
    )
    actual = dict(
        find_overlaps(docs_df, benchmark(spark, [(7, " ".join(item))])).collect()
    )
    assert actual == {
        n: [(2, 13, 7)] if len(positions) == 2 else []
        for n, positions in enumerate(substitutions)
    }


def test_overlaps_match_brute_force(spark, either_join):
    rng = random.Random(4)
    items, docs = (
        [rng.choices("abc", k=rng.randint(13, 40)) for _ in range(count)]
        for count in (12, 150)
    )
    expected = {
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if any(
            sum(map(str.__ne__, doc_ngram, item_ngram)) <= 2
            for doc_ngram in word_ngrams(doc)
            for item_ngram in word_ngrams(item)
        )
    }
    tables = documents(spark, enumerate(map(" ".join, docs))), benchmark(
        spark, enumerate(map(" ".join, items))
    )
    actual = {
        (doc_id, overlap.item_id)
        for doc_id, overlaps in find_overlaps(*tables).collect()
        for overlap in overlaps
    }
    assert actual == expected and 20 < len(expected) < 500


def test_short_items_require_exact_match_and_items_below_min_length_are_ignored(spark):
    short_item = "one two three four five six seven eight nine"
    docs_df = documents(
        spark,
        [
            (1, f"so {short_item} ten"),
            (2, short_item.replace("nine", "none")),
            (3, "a b c d e f g"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, short_item), (2, "a b c d e f g")])
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(2,), (3,)]


def test_hot_seed_threshold_does_not_change_overlaps(spark, either_join):
    rng = random.Random(9)
    items = [" ".join(rng.choices("abc", k=rng.randint(7, 30))) for _ in range(40)]
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(120)]
    texts += [
        *items,
        *(f"c {item} a" for item in items),
        *(item[:-2] for item in items),
        None,
    ]
    tables = documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    expected = dict(find_overlaps(*tables, SpacedSeeds(crowd=10**9)).collect())
    clean_ids = [(doc_id,) for doc_id in sorted(expected) if not expected[doc_id]]
    assert 20 < len(clean_ids) < 200
    for seeds in (SpacedSeeds(crowd=0), SpacedSeeds(crowd=1)):
        assert dict(find_overlaps(*tables, seeds).collect()) == expected
        assert (
            sorted(collect_sorted_rows(drop_contaminated(*tables, seeds), "doc_id"))
            == clean_ids
        )


@pytest.mark.parametrize(("template_words", "kept"), [(9, 399), (20, 0)])
def test_shared_template_does_not_cause_join_explosion(
    spark, monkeypatch, template_words, kept
):
    template = generate_text("template", template_words)
    items = [
        (n, f"{template} " + " ".join(f"item{n}word{k}" for k in range(12)))
        for n in range(400)
    ]
    docs = [
        (0, items[5][1]),
        *(
            (n, f"{generate_text(n, 20)} {template} {generate_text(-n, 20)}")
            for n in range(1, 400)
        ),
    ]
    original_alignments = contamination._alignments
    alignment_counts = []

    def spy_alignments(*args):
        alignments_df = original_alignments(*args)
        alignment_counts.append(alignments_df.count())
        return alignments_df

    monkeypatch.setattr(contamination, "_alignments", spy_alignments)
    assert (
        drop_contaminated(documents(spark, docs), benchmark(spark, items)).count()
        == kept
    )
    assert alignment_counts[0] <= 10 * (len(docs) - kept)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("######",))


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    suffix = LONG_TEXT[-300:]
    items_df = benchmark(spark, [(None, suffix), (None, suffix), (2, None), (3, "")])
    clean_df = drop_contaminated(odd_docs, items_df)
    assert clean_df.columns == odd_docs.columns and collect_sorted_rows(
        clean_df
    ) == collect_sorted_rows(odd_docs.filter("NOT doc_id <=> 4"))
    assert collect_sorted_rows(
        drop_contaminated(odd_docs, benchmark(spark, []))
    ) == collect_sorted_rows(odd_docs)
    assert drop_contaminated(no_docs, items_df).isEmpty()


def test_query_flags_all_verbatim_matches_and_few_others(spark, sample_dir):
    benchmark_ngrams = {
        ngram
        for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
        for ngram in word_ngrams(split_words(text))
    }
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id
        for doc_id, text in docs
        if not benchmark_ngrams.isdisjoint(word_ngrams(split_words(text)))
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
