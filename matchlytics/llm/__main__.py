"""Run one corpus query: ``python -m matchlytics.llm NAME --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from matchlytics.llm import queries
from matchlytics.session import build_session

QUERIES = (
    queries.document_languages,
    queries.document_perplexities,
    queries.personal_data_spans,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.benchmark_contamination,
    queries.page_texts,
    queries.exact_duplicates,
    queries.archived_page_records,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="matchlytics.llm", description="Apply a corpus operator to its table."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder of the <name>.parquet tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
