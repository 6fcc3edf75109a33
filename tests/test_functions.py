import json
import random
from datetime import UTC, date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from matchlytics.functions import game, nested, numbers, times
from matchlytics.schemas import FLAG, REAL, TEXT, TIME, WHOLE, build_struct
from tests.builders import make_dataframe, collect_sorted_rows


def apply(spark, data_type, values, expression):
    """Evaluate ``expression`` on a column ``x`` of ``values`` and return the results in input order."""
    df = make_dataframe(
        spark,
        build_struct(n=WHOLE, x=data_type),
        [{"n": n, "x": x} for n, x in enumerate(values)],
    )
    return [value for _, value in sorted(df.select("n", expression).collect())]


def test_time_functions_use_utc_regardless_of_session_timezone(spark):
    # The second timestamp falls in the daylight saving gap of the test session's time zone.
    timestamps = [
        datetime(2024, 3, 3, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        None,
    ]
    assert apply(spark, TIME, timestamps, times.to_utc_date("x")) == [
        date(2024, 3, 3),
        date(2024, 3, 10),
        None,
    ]
    week_starts = apply(
        spark, TIME, timestamps, times.week_start_date(times.to_utc_date("x"))
    )
    assert week_starts == [date(2024, 2, 26), date(2024, 3, 4), None]
    hours = apply(
        spark, TIME, timestamps, times.format_timestamp(times.truncate_to_hour("x"))
    )
    assert hours == ["2024-03-03 23:00:00", "2024-03-10 02:00:00", None]


@pytest.mark.parametrize(
    "run_time",
    [
        datetime(2099, 1, 1, 3, 0, 0, 999),
        datetime(2099, 1, 1, 12, tzinfo=timezone(timedelta(hours=9))),
    ],
)
def test_batch_timestamp_is_utc_string(spark, run_time):
    assert (
        spark.range(1).select(times.batch_timestamp(run_time)).first()[0]
        == "2099-01-01 03:00:00"
    )


def test_round_for_display_rounds_half_to_even_like_numpy(spark):
    values = [
        2.25,
        2.75,
        -0.25,
        *(100 * (wins / games) for games in (40, 80, 400) for wins in range(games)),
    ]
    assert (
        apply(spark, REAL, values, numbers.round_for_display(col("x")))
        == np.round(values, 1).tolist()
    )


def test_minmax_scale(spark):
    global_window = Window.partitionBy(lit(0))
    assert apply(
        spark, REAL, [2, 4, 10, None], numbers.minmax_scale("x", global_window)
    ) == [0, 0.25, 1, None]
    assert apply(spark, REAL, [3, 3], numbers.minmax_scale("x", global_window)) == [
        None,
        None,
    ]
    assert apply(
        spark,
        REAL,
        [3, None],
        numbers.minmax_scale("x", global_window, on_constant=0.5),
    ) == [0.5, None]


def test_extract_patch_returns_major_and_minor_version(spark):
    cases = {
        "3.10.424.3452": "3.10",
        "3.9": "3.9",
        "03.9.": "03.9",
        "3.9x.1": None,
        "3": None,
        " 3.9": None,
    }
    cases |= {"3.9\n": None, "٣.٩": None, "1234567890.1": None, "": None, None: None}
    assert apply(spark, TEXT, cases, game.extract_patch("x")) == list(cases.values())


def test_parse_human_players_deduplicates_without_trimming(spark):
    player_lists = ["a,b,a,,BOT, a,bot,", "", None]
    assert apply(spark, TEXT, player_lists, game.parse_human_players("x")) == [
        ["a", "b", " a", "bot"],
        [],
        None,
    ]


def test_decode_position():
    assert [game.decode_position(code) for code in (1, 2, 3, 4, 5)] == [
        "TOP",
        "JUNGLE",
        "MIDDLE",
        "BOTTOM",
        "UTILITY",
    ]
    for code in (0, 6):
        with pytest.raises(ValueError):
            game.decode_position(code)


@pytest.mark.parametrize(
    ("document", "schema", "shape"),
    [
        (
            '{"a":{"b":[{"c":1},{"c":2}],"d":"x"},"e":[true,null],"f":-1.5}',
            build_struct(a=build_struct(d=TEXT), f=REAL),
            dict,
        ),
        ('["a",null,"b c"]', ArrayType(TEXT), list),
    ],
)
def test_parse_json_strict_accepts_only_well_formed_json(
    spark, document, schema, shape
):
    def is_well_formed(text):
        try:
            return isinstance(
                json.loads(text, parse_constant=_reject_json_constant), shape
            )
        except ValueError:
            return False

    # Fuzz the synthetic document by truncating it at every offset and injecting tokens at random offsets.
    rng = random.Random(5)
    tokens = [
        *"{}[],:\"' \n\\0x",
        "NaN",
        "null",
        "{}",
        '],"closed":true}',
        '],"seal":0}',
    ]
    texts = [document[:end] for end in range(len(document) + 1)] + [
        document + token for token in tokens
    ]
    injections = [
        '],"x":[1',
        '],"x":["b"',
        f'],"values":[{document}',
        f'],"values":[{document},{document}',
        "]}",
    ]
    texts += [document + injection for injection in (*injections, f",{document}")]
    for _ in range(3000):
        offset = rng.randrange(len(document))
        texts.append(
            document[:offset]
            + rng.choice(["", *tokens])
            + document[offset + rng.randrange(2) :]
        )
    parsed = apply(spark, TEXT, texts, nested.parse_json_strict(col("x"), schema))
    assert [
        text
        for text, value in zip(texts, parsed)
        if (value is not None) != is_well_formed(text)
    ] == []


def _reject_json_constant(constant):
    raise ValueError(constant)


def test_parse_json_strict_nulls_only_mistyped_fields(spark):
    parse_expr = nested.parse_json_strict(col("x"), build_struct(a=WHOLE, b=WHOLE))
    assert apply(
        spark, TEXT, ['{"a":"n/a","b":2}', '{"a":{"b":1},"b":2}', None], parse_expr
    ) == [(None, 2), (None, 2), None]


def test_json_row_round_trip_is_lossless(spark):
    schema = build_struct(whole=WHOLE, real=REAL, text=TEXT, flag=FLAG)
    values = [
        (2**63 - 1, 1 / 3, 'a "b"\n😀', True),
        (-1, 5e-324, "", False),
        (0, 1e300, "null", None),
        (None,) * 4,
    ]
    df = make_dataframe(spark, schema, [dict(zip(schema.names, row)) for row in values])
    encoded_df = df.select(nested.to_json_row(schema.names).alias("encoded"))
    assert {tuple(json.loads(text)) for (text,) in encoded_df.collect()} == set(values)
    assert collect_sorted_rows(
        encoded_df.select(*nested.from_json_row("encoded", schema))
    ) == collect_sorted_rows(df)
