"""The written forms of personal identifiers, and where they stand in a text. Only built-in functions are used.

The patterns never backtrack and never start in the middle of a run that has failed, so matching takes linear
time and constant stack however long a text or a run of digits is.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    desc,
    forall,
    inline,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    translate,
    when,
)

from matchlytics.llm.frames import evaluate_once, select_keyed_texts

CANDIDATE_KIND = "candidate"
CONTEXT_CHARS = 48
MIN_CANDIDATE_CHARS = 6
# What each digit adds to a Luhn sum where it is doubled.
LUHN_DOUBLED_DIGITS = "0246813579"


class IdentifierFormat(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _passes_luhn(value: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, translate(digit, "0123456789", LUHN_DOUBLED_DIGITS))
            .otherwise(digit)
            .cast("int")
        )

    from_the_right = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    return (
        aggregate(
            transform(from_the_right, worth), lit(0), lambda total, digit: total + digit
        )
        % 10
        == 0
    )


SEED_FORMATS = {
    "email": IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": IdentifierFormat(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    # A whole run of 12 to 19 digits, with at most one space or hyphen between two of them.
    "card": IdentifierFormat(
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        _passes_luhn,
    ),
    "phone": IdentifierFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}

# Anything that might be an identifier: a token with a digit or an at sign, or several groups of digits.
CANDIDATE_FORMAT = IdentifierFormat(
    r"(?<![\p{L}\p{N}])(?=[(A-Za-z._%+-]{0,64}+[0-9@])(?:[+@]|\((?=[0-9]{1,5}\)))?[A-Za-z0-9]++"
    r"(?:(?:[._%+@:/#-]{1,2}|(?<=[0-9])[ ()-]{1,3}(?=[0-9]))[A-Za-z0-9]++)*+",
    lambda value: (F.length(value) >= MIN_CANDIDATE_CHARS) & value.rlike("[0-9@]"),
)


def mentions(docs: DataFrame) -> DataFrame:
    """The valid matches of the seed forms, and the candidates that overlap none of them.

    A row has the ``doc`` key, ``kind``, ``value``, ``start`` and ``end`` in code points, and a little of the text
    ``before`` and ``after``. Matches of one kind are leftmost and do not overlap; an invalid one is not retried.
    """
    forms = {**SEED_FORMATS, CANDIDATE_KIND: CANDIDATE_FORMAT}
    matches = (
        select_keyed_texts(docs)
        .filter(col("text").rlike("[0-9@]"))
        .select(
            "doc",
            inline(
                concat(*(_extract_matches(kind, form) for kind, form in forms.items()))
            ),
        )
        .distinct()
    )
    length = F.length("value")
    end = F.sum(col("gap") + length).over(
        Window.partitionBy("doc", "kind").orderBy("number")
    )
    placed = (
        matches.repartition("doc")
        .withColumn("end", end)
        .withColumn("start", col("end") - length)
        .filter("valid")
    )

    is_seed = col("kind") != CANDIDATE_KIND
    by_start = Window.partitionBy("doc")
    seeds_reach = F.max(when(is_seed, col("end"))).over(by_start.orderBy("start"))
    next_seed = F.min(when(is_seed, col("start"))).over(by_start.orderBy(desc("start")))
    overlaps = coalesce(
        (seeds_reach > col("start")) | (next_seed < col("end")), lit(False)
    )
    standing = placed.withColumn("stands", is_seed | ~overlaps).filter("stands")
    return standing.select("doc", "kind", "value", "start", "end", "before", "after")


def _extract_matches(kind: str, form: IdentifierFormat) -> Column:
    """The matches in ``text``. Their places follow from their lengths and those of the ``gap`` before each."""

    def described(gaps: Column) -> Column:
        return transform(
            regexp_extract_all("text", lit(form.pattern), 0),
            lambda value, number: struct(
                lit(kind).alias("kind"),
                number.alias("number"),
                value.alias("value"),
                form.is_valid(value).alias("valid"),
                F.length(gaps[number]).alias("gap"),
                right(gaps[number], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[number + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return evaluate_once(split("text", form.pattern), described)
