import duckdb
import pytest

from matchlytics.llm import queries
from matchlytics.llm.__main__ import main
from tests.compare import assert_same_table
from tests.llm.corpora import LONG_TEXT, documents, pages

TEXTS = [None, "", " ", "a b", "ab", "a b", "é😀", LONG_TEXT, LONG_TEXT]


@pytest.fixture(scope="module")
def copies_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("copies")
    pages_df = pages(
        spark,
        [(page_id, f"http://h/{page_id}", html) for page_id, html in enumerate(TEXTS)],
    )
    for name, df in {
        "documents": documents(spark, enumerate(TEXTS)),
        "pages": pages_df,
    }.items():
        df.toPandas().to_parquet(data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "copies_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.exact_duplicates,
            queries.EXACT_DUPLICATES_SQL,
            id="exact_duplicates",
        ),
        pytest.param(
            queries.archived_page_records,
            queries.ARCHIVED_PAGE_RECORDS_SQL,
            id="archived_page_records",
        ),
    ],
)
def test_query_matches_reference_sql(request, spark, tables, query, statement):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        assert_same_table(
            query(spark, data_dir), connection.sql(statement).to_arrow_table()
        )


def test_cli_writes_query_result(spark, copies_dir, tmp_path):
    main(["page_texts", "--data", copies_dir, "--output", str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).count() == len(TEXTS)
