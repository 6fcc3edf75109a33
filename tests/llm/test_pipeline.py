import pytest

import corpus_pipeline
from matchlytics.scratch import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

BENCHMARK_ITEM = generate_text("benchmark item", 25)


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    clean_texts = {n: generate_text(n, 120) for n in range(100, 160)}
    dirty_texts = {
        200: generate_text("foreign", 80, ("xq", "zzy", "pf", "thr")),
        201: clean_texts[100],
        202: f"{clean_texts[101]}\n{generate_text('own', 50)}",
        203: f"{clean_texts[102]} bako",
        204: f"{generate_text('before', 60)} {BENCHMARK_ITEM} {generate_text('after', 60)}",
    }
    docs_df = documents(
        spark,
        [
            *((*row, "aa") for row in clean_texts.items()),
            *dirty_texts.items(),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = (
            input_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .filter("doc_id > 0")
        )
        dropped_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(dropped_df)
        ]
    assert list(dropped_ids_by_stage.values()) == [
        [1, 2, 3, 200],
        [201],
        [5, 203],
        [204],
    ]
    assert collect_sorted_rows(docs_df.filter("doc_id >= 100"), "doc_id", "text") == [
        *clean_texts.items(),
        (202, generate_text("own", 50)),
    ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert collect_sorted_rows(
        pieces_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_empty_corpus_produces_no_sequences(spark, data_dir, no_docs):
    no_docs.write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
