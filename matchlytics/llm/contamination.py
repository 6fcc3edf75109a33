"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A mask selects some positions in a short word sequence and ignores the rest. The selected words are hashed at
every position of the benchmark and the corpus, and the two are joined on the hash. Each hit aligns a document
with an item, and the surrounding words are then verified one by one. Only built-in Spark functions are used.

Benchmarks are often templated, so a seed such as "which of the following is true" may occur in thousands of
items. These frequent seeds produce no alignments directly. The windows around them are rehashed with masks
dense enough that only a true overlap matches, so a document that merely uses the phrase joins to no item.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_repeat,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from matchlytics.llm.frames import (
    evaluate_once,
    select_keyed_texts,
    join_doc_results,
    workspace,
)
from matchlytics.operators.joins import SizedFrame, lookup_join
from matchlytics.scratch import Scratch


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria, and seed masks guaranteed to detect every overlap that meets them."""

    window: int = 13
    """Minimum number of consecutive words in an overlap."""
    substitutions: int = 2
    """Maximum number of mismatched words in an overlap."""
    least_words: int = 8
    """Shorter items are ignored. Other items shorter than the window must match exactly and in full."""
    masks: tuple[str, ...] = ("###.###", "###.#..##")
    crowd: int = 16
    """A seed with more benchmark occurrences than this is frequent. Affects performance only, not results."""

    def __post_init__(self):
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks would miss a window whose words {substituted} are substituted"
                )
        if min(map(len, self.masks)) > self.least_words:
            raise ValueError("no mask fits the shortest items")

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def exact_masks(self) -> list[str]:
        """One mask per combination of substituted positions in a window, plus one per short-item length."""
        substitution_sets = combinations(range(self.window), self.substitutions)
        spaced_masks = [
            "".join(
                "." if offset in substituted else "#" for offset in range(self.window)
            )
            for substituted in substitution_sets
        ]
        return spaced_masks + [
            "#" * length for length in range(self.least_words, self.window)
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id`` and its ``overlaps`` with the ``benchmark`` items for each row of ``docs``.

    Words are lower-cased runs of letters and digits, so matching ignores case, punctuation and line breaks. The
    longest overlap is reported for each alignment of a document with an item: its ``start`` and ``length`` in
    document words, and the ``item_id``. Null or short texts and an empty benchmark produce no overlaps.
    Duplicate items are counted once.
    """
    return _with_overlaps(docs, benchmark, seeds, every_item=True).select(
        "row.doc_id", "overlaps"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_overlaps` finds no overlap, preserving all columns.

    One overlap is enough to drop a document, so a passage shared by many items is checked against only one of them.
    """
    return (
        _with_overlaps(docs, benchmark, seeds, every_item=False)
        .filter(size("overlaps") == 0)
        .select("row.*")
    )


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, every_item: bool
) -> DataFrame:
    with workspace(docs.sparkSession) as scratch:
        items = (
            benchmark.select("item_id", "text")
            .distinct()
            .withColumn("item", monotonically_increasing_id())
        )
        items = SizedFrame.saved(
            items.withColumn("words", _tokenize(col("text"))), scratch
        )
        alignments = lookup_join(
            _alignments(
                select_keyed_texts(docs), items.rows, seeds, every_item, scratch
            ),
            items,
            "item",
        )
        candidates = SizedFrame.saved(
            alignments.groupBy("doc").agg(
                collect_list(_benchmark_excerpt(seeds)).alias("excerpts")
            )
        )

    def verify_overlaps(words: Column) -> Column:
        overlaps = transform(
            "excerpts", lambda excerpt: _longest_overlap(words, excerpt)
        )
        return sort_array(array_compact(overlaps))

    overlaps = when(
        col("excerpts").isNotNull(),
        evaluate_once(_tokenize(col("row.text")), verify_overlaps),
    ).otherwise(array())
    return join_doc_results(docs, candidates).withColumn("overlaps", overlaps)


def _alignments(
    docs: DataFrame,
    items: DataFrame,
    seeds: SpacedSeeds,
    every_item: bool,
    scratch: Scratch,
) -> DataFrame:
    """Return candidate (``doc``, ``item``, ``shift``) alignments with their first and last hit positions in the item."""

    def aggregate_hits(hits: DataFrame) -> DataFrame:
        hit_bounds = F.min("at").alias("first_hit"), F.max("at").alias("last_hit")
        return hits.groupBy(
            "doc", "item", (col("place") - col("at")).alias("shift")
        ).agg(*hit_bounds)

    item_seeds = scratch.save(_seed_hashes(items, "item", seeds))
    frequent_seeds = SizedFrame.saved(
        item_seeds.groupBy("seed")
        .count()
        .filter(col("count") > seeds.crowd)
        .drop("count"),
        scratch,
    )
    index = item_seeds.join(
        frequent_seeds.join_side, "seed", "left_anti"
    ).withColumnRenamed("place", "at")
    # Index each frequent seed once, with a null item at position 0, so its shifts equal its document positions.
    index = index.unionByName(
        frequent_seeds.rows.withColumn("at", lit(0)), allowMissingColumns=True
    )
    hits = _seed_hashes(docs, "doc", seeds).join(
        SizedFrame.saved(index, scratch).join_side, "seed"
    )
    seed_alignments = scratch.save(aggregate_hits(hits))
    if not frequent_seeds.count:
        return seed_alignments

    doc_positions = seed_alignments.filter(col("item").isNull()).withColumnRenamed(
        "shift", "place"
    )
    item_positions = item_seeds.join(frequent_seeds.join_side, "seed", "left_semi")
    windows = _extract_windows(
        docs, "doc", doc_positions, seeds, scratch
    ), _extract_windows(items, "item", item_positions, seeds, scratch)
    window_alignments = aggregate_hits(
        _match_windows(*windows, seeds, every_item, scratch)
    )
    grouped = (
        seed_alignments.filter(col("item").isNotNull())
        .unionByName(window_alignments)
        .groupBy("doc", "item", "shift")
    )
    return scratch.save(
        grouped.agg(
            F.min("first_hit").alias("first_hit"), F.max("last_hit").alias("last_hit")
        )
    )


def _extract_windows(
    texts: DataFrame,
    key: str,
    positions: DataFrame,
    seeds: SpacedSeeds,
    scratch: Scratch,
) -> DataFrame:
    """Return the word hashes of each ``window`` that could contain a seed at ``positions``, truncated at the text end."""
    max_lookback = seeds.window - 1 - min(offsets[-1] for offsets in seeds.offsets)
    start = explode(
        sequence(greatest(col("place") - max_lookback, lit(0)), "place")
    ).alias("start")
    starts = SizedFrame.saved(
        positions.select(key, start)
        .groupBy(key)
        .agg(collect_set("start").alias("starts")),
        scratch,
    )
    hashed = lookup_join(texts.select(key, "text"), starts, key, "inner").select(
        key, "starts", _word_hashes()
    )
    exploded = hashed.select(key, "hashes", explode_outer("starts").alias("place"))
    return exploded.select(
        key, "place", F.slice("hashes", col("place") + 1, seeds.window).alias("window")
    )


def _match_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    seeds: SpacedSeeds,
    every_item: bool,
    scratch: Scratch,
) -> DataFrame:
    """Join document windows (``doc``, ``place``) to item windows (``item``, ``at``) that match under an exact mask."""

    def hash_with_masks(windows: DataFrame) -> DataFrame:
        selected_hashes = (
            when(substring("mask", n + 1, 1) == "#", get("window", n))
            for n in range(seeds.window)
        )
        with_masks = windows.withColumn("mask", explode(lit(seeds.exact_masks)))
        return with_masks.withColumn("seed", xxhash64("mask", *selected_hashes))

    complete_windows = item_windows.filter(
        (size("window") == seeds.window) | (col("place") == 0)
    )
    complete_windows = scratch.save(
        complete_windows.withColumn("wording", xxhash64("window"))
    )
    index = hash_with_masks(
        complete_windows.select("wording", "window").distinct()
    ).filter(F.length("mask") == size("window"))
    index = index.select("seed", "wording")
    postings = complete_windows.select("wording", "item", col("place").alias("at"))
    if not every_item:
        index = index.dropDuplicates(["seed"])
        postings = postings.dropDuplicates(["wording"])
    probes = hash_with_masks(doc_windows).filter(F.length("mask") <= size("window"))
    matches = (
        probes.join(SizedFrame.saved(index, scratch).join_side, "seed")
        .select("doc", "place", "wording")
        .distinct()
    )
    return scratch.save(matches).join(
        SizedFrame.saved(postings, scratch).join_side, "wording"
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _word_hashes() -> Column:
    return transform(_tokenize(col("text")), lambda word: xxhash64(word)).alias(
        "hashes"
    )


def _seed_hashes(texts: DataFrame, key: str, seeds: SpacedSeeds) -> DataFrame:
    """Compute the ``seed`` hash for every mask at each position (``place``) where it fits in the text."""
    hashed = texts.select(key, _word_hashes())
    # An inner explode would make Spark tokenize every text again just to check whether the array is empty.
    exploded = hashed.select(
        key, "hashes", posexplode_outer("hashes").alias("place", "hash")
    )
    position = col("place")
    mask_hashes = [
        when(
            position + offsets[-1] < size("hashes"),
            xxhash64(
                lit(mask_index),
                *(get("hashes", position + offset) for offset in offsets),
            ),
        )
        for mask_index, offsets in enumerate(seeds.offsets)
    ]
    return exploded.select(
        key, "place", explode(array(*mask_hashes)).alias("seed")
    ).filter(col("seed").isNotNull())


def _benchmark_excerpt(seeds: SpacedSeeds) -> Column:
    """Return the item's words within one window of an alignment's hits, and their aligned ``start`` in the document."""
    item_start = greatest(col("first_hit") - seeds.window, -col("shift"), lit(0))
    is_short = size("words") < seeds.window
    return struct(
        "item_id",
        (item_start + col("shift")).alias("start"),
        F.slice(
            "words", item_start + 1, col("last_hit") + seeds.window - item_start
        ).alias("words"),
        when(is_short, greatest(size("words"), lit(seeds.least_words)))
        .otherwise(seeds.window)
        .alias("needed"),
        when(is_short, 0).otherwise(seeds.substitutions).alias("allowed"),
    )


def _longest_overlap(words: Column, excerpt: Column) -> Column:
    """Return the longest span of ``excerpt`` matching ``words`` within the substitution limit, or null if too short."""
    max_substitutions = excerpt["allowed"]

    def find_mismatches(aligned_words: Column) -> Column:
        """Return the mismatch positions, padded with sentinels at both ends."""
        mismatches = transform(
            aligned_words,
            lambda word, position: when(word != excerpt["words"][position], position),
        )
        return concat(
            array(lit(-1)),
            array_compact(mismatches),
            array_repeat(size(aligned_words), max_substitutions + 1),
        )

    def select_longest_span(boundaries: Column) -> Column:
        def build_span(boundary: Column, index: Column) -> Column:
            return struct(
                (get(boundaries, index + max_substitutions + 1) - boundary - 1).alias(
                    "length"
                ),
                (-boundary).alias("earliness"),
            )

        longest = array_max(transform(boundaries, build_span))
        start = excerpt["start"] - longest["earliness"] + 1
        overlap = struct(
            start.alias("start"),
            longest["length"].alias("length"),
            excerpt["item_id"].alias("item_id"),
        )
        return when(longest["length"] >= excerpt["needed"], overlap)

    return evaluate_once(
        evaluate_once(
            F.slice(words, excerpt["start"] + 1, size(excerpt["words"])),
            find_mismatches,
        ),
        select_longest_span,
    )
