"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from matchlytics.schemas import TEXT, WHOLE, build_struct
from tests.builders import make_dataframe

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc row key count runs spans overlaps node host paths kept score".split()
)


def generate_text(
    seed, num_words, syllables=("ba", "ko", "mi", "ten", "ru", "sha", "lo", "vik")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


LONG_TEXT = "\n".join(generate_text(f"long{line}", 50) for line in range(1500))
REPEATED_TEXT = generate_text("repeated", 30)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, LONG_TEXT),
    (5, REPEATED_TEXT),
    (5, REPEATED_TEXT),
    (None, generate_text("unnamed", 30)),
    (-(2**63), "İ 😀 é   \x00 ß"),
]


def add_colliding_columns(df):
    return df.withColumns({name: lit("untouched") for name in COLLIDING_COLUMNS})


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples, plus ``COLLIDING_COLUMNS``."""
    schema = build_struct(doc_id=WHOLE, text=TEXT, lang=TEXT)
    return add_colliding_columns(
        make_dataframe(spark, schema, [dict(zip(schema.names, row)) for row in rows])
    )


def pages(spark, rows):
    schema = build_struct(page_id=WHOLE, url=TEXT, html=TEXT)
    pages_df = make_dataframe(
        spark, schema, [dict(zip(schema.names, row)) for row in rows]
    )
    return add_colliding_columns(pages_df).withColumn("text", lit(1))


def read_sample_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
