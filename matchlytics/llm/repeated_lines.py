"""Deduplicate repeated runs of lines across a corpus, using a suffix array over line ids.

Lines are trimmed of ASCII whitespace and compared by a 128-bit hash. Blank lines are skipped, so they neither
start nor break a run. A unique line cannot be part of a repeat, so unique lines only split documents into
sequences of duplicate lines, and the suffix array is built over those sequences. No text is shuffled to find
the runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from matchlytics.llm.frames import (
    evaluate_once,
    select_keyed_texts,
    join_doc_results,
    replace_text,
    workspace,
)
from matchlytics.llm.suffix_array import longest_previous_factors
from matchlytics.operators.balance import mean_rows_per_partition
from matchlytics.operators.joins import SizedFrame, skew_join
from matchlytics.scratch import Scratch

LINE_TRIM_CHARS = " \t\x0b\x0c\r"
MIN_LINES = 1
MIN_CHARS = 20


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the removed ``runs`` for each row of ``docs``.

    A run is a maximal sequence of consecutive lines that also starts earlier, in the same document or in one
    with a smaller id. It is removed, along with any blank lines inside it, if it has at least ``min_lines`` lines
    and ``min_chars`` characters. A short line such as "Yes." is therefore kept when it repeats on its own, but
    removed when it is part of a copied passage. ``runs`` lists each run's zero-based ``first_line`` and
    ``last_line``; runs copied from different sources may overlap. Null and empty texts are returned unchanged.
    """
    deduplicated = _with_deduplicated_text(docs, min_lines, min_chars)
    return deduplicated.select(
        "row.doc_id", "text", coalesce("runs", array()).alias("runs")
    )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove the runs found by :func:`find_repeated_runs` from ``docs``, dropping documents that become blank."""
    deduplicated = _with_deduplicated_text(docs, min_lines, min_chars)
    return replace_text(
        deduplicated.filter(col("runs").isNull() | col("text").rlike(r"\S")),
        col("text"),
    )


def _with_deduplicated_text(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    with workspace(docs.sparkSession) as scratch:
        lines = scratch.save(
            _duplicate_line_sequences(docs, min_lines, min_chars, scratch)
        )
        runs = _maximal_runs(lines, longest_previous_factors(lines, scratch))
        runs = runs.filter((col("repeat") >= min_lines) & (col("chars") >= min_chars))
        sorted_runs = sort_array(collect_list(struct("first_line", "last_line"))).alias(
            "runs"
        )
        runs_by_doc = SizedFrame.saved(runs.groupBy("doc").agg(sorted_runs))

    def drop_runs(all_lines):
        removed_indices = flatten(
            transform("runs", lambda run: sequence(run["first_line"], run["last_line"]))
        )
        kept_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), removed_indices
        )
        return array_join(transform(kept_indices, lambda index: all_lines[index]), "\n")

    text = when(
        col("runs").isNotNull(), evaluate_once(split("row.text", "\n"), drop_runs)
    ).otherwise(col("row.text"))
    return join_doc_results(docs, runs_by_doc).withColumn("text", text)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Hash each non-blank line. ``number`` is its index among all lines and ``place`` its index among non-blank ones."""
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, index: struct(
            index.alias("number"), btrim(line, lit(LINE_TRIM_CHARS)).alias("content")
        ),
    )
    non_blank_lines = F.filter(numbered_lines, lambda line: line["content"] != "")
    content = col("line.content")
    return (
        select_keyed_texts(docs)
        .select("doc", posexplode(non_blank_lines).alias("place", "line"))
        .select(
            "doc",
            "place",
            "line.number",
            length(content).alias("chars"),
            xxhash64(content).alias("high"),
            xxhash64(lit(1), content).alias("low"),
        )
    )


def _duplicate_line_sequences(
    docs: DataFrame, min_lines: int, min_chars: int, scratch: Scratch
) -> DataFrame:
    """Encode consecutive duplicate lines as symbol sequences, keeping the sequences long enough to contain a run."""
    lines = SizedFrame.saved(_hash_lines(docs), scratch)
    is_hot = col("count") > mean_rows_per_partition(docs.sparkSession, lines.count)
    duplicate_hashes = (
        lines.rows.groupBy("high", "low").count().filter(col("count") > 1)
    )
    symbols = scratch.save(
        duplicate_hashes.withColumn("symbol", monotonically_increasing_id())
    )
    duplicate_lines = (
        skew_join(lines.rows, symbols, ["high", "low"], "inner", is_hot)
        .drop("high", "low", "count")
        .distinct()
        .repartitionByRange("doc")
        .sortWithinPartitions("doc", "place")
        .withColumn("position", monotonically_increasing_id())
    )
    sequence_window = Window.partitionBy("doc", col("position") - col("place")).orderBy(
        "position"
    )
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_long_enough = (count("*").over(full_window) >= min_lines) & (
        F.sum("chars").over(full_window) >= min_chars
    )
    window_columns = {
        "sequence": F.min("position").over(full_window),
        "chars_so_far": F.sum("chars").over(sequence_window),
        "roomy": is_long_enough,
    }
    return (
        duplicate_lines.withColumns(window_columns)
        .filter("roomy")
        .drop("roomy", "place")
    )


def _maximal_runs(lines: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return the line range and character count of each repeat that is not a suffix of the previous one."""
    starts = lines.join(repeats, "position").withColumn(
        "end", col("position") + col("repeat") - 1
    )
    previous_end = lag("end", 1, -1).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    starts = starts.withColumn("previous_end", previous_end).filter(
        col("end") > col("previous_end")
    )
    ends = lines.select("position", "number", "chars_so_far").toDF(
        "end", "last_line", "chars_at_end"
    )
    run_chars = col("chars_at_end") - col("chars_so_far") + col("chars")
    first_line = col("number").alias("first_line")
    return starts.join(ends, "end").select(
        "doc", first_line, "last_line", "repeat", run_chars.alias("chars")
    )
