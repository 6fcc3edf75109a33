"""Personal data, found by bootstrapping from the identifiers whose form gives them away.

Valid e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The one or two words on
either side of any identifier-like token are its patterns, and patterns and distinct values form a bipartite
graph. In turns, a pattern is scored by how many of its values are known identifiers, and a value by the
patterns that vouch for it (after Agichtein and Gravano, 2000). So "call me on +1 ..." teaches that the local
number in another "call me on" is a phone number, and that number's other contexts may teach further patterns.
Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    lower,
    mode,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    try_element_at,
    upper,
    when,
)

from matchlytics.llm.frames import (
    evaluate_once,
    join_doc_results,
    replace_text,
    workspace,
)
from matchlytics.llm.identifiers import CANDIDATE_KIND, SEED_FORMATS, mentions
from matchlytics.operators.joins import SizedFrame, lookup_join
from matchlytics.scratch import Scratch


@dataclass(frozen=True)
class BootstrapThresholds:
    """How much evidence a pattern needs before it may name new identifiers."""

    min_support: int = 3
    """Distinct known identifiers that it must have been seen with."""
    min_confidence: float = 0.5
    """Their summed confidence, over one more than the number of its distinct values. Unknown values that have the
    shape of a given seed are not counted, or a few examples could never outweigh the many that are to be found."""
    min_cue_rate: float = 0.01
    """The share of all occurrences of its words that stand beside an identifier-like token; it rules out "the"."""
    max_turns: int = 5
    """How many steps a discovery may lie from the seeds. Meaning drifts with each."""


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    caution: BootstrapThresholds = BootstrapThresholds(),
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and its ``spans``, in order of start and then of kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``confidence``, and says whether
    it was ``discovered`` or is a valid match of a seed form. A discovered value is marked wherever it stands, has
    the kind of the identifiers that taught it, and never overlaps a valid match. ``seeds`` may add known
    identifiers of any ``kind`` by their ``value``; a few that share a context are enough to find the others of
    their shape there, however many those are. A null or empty text has no spans.
    """
    return _with_spans(docs, seeds, caution).select("row.doc_id", "spans")


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    caution: BootstrapThresholds = BootstrapThresholds(),
) -> DataFrame:
    """``docs`` with a tag such as ``<EMAIL>`` for each span of personal data; overlapping spans share one."""
    text = col("row.text")

    def cover(done: Column, span: Column) -> Column:
        between = substr(text, done["end"] + 1, span["start"] - done["end"])
        tagged = concat(done["text"], between, lit("<"), upper(span["kind"]), lit(">"))
        so_far = when(span["start"] >= done["end"], tagged).otherwise(done["text"])
        return struct(
            so_far.alias("text"), greatest(done["end"], span["end"]).alias("end")
        )

    start = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    redacted = aggregate(
        "spans",
        start,
        cover,
        lambda done: concat(done["text"], substr(text, done["end"] + 1)),
    )
    return replace_text(_with_spans(docs, seeds, caution), redacted)


def _with_spans(
    docs: DataFrame, seeds: DataFrame | None, caution: BootstrapThresholds
) -> DataFrame:
    with workspace(docs.sparkSession) as scratch:
        found = scratch.save(mentions(docs))
        valid = found.filter(col("kind") != CANDIDATE_KIND)
        given, graph = valid.select("value", "kind"), _build_pattern_graph(
            docs, found, caution, scratch
        )
        if seeds is None:
            graph = graph.withColumn("lookalike", lit(False))
        else:
            seeds = seeds.select("value", "kind").dropna()
            given, graph = given.unionByName(seeds), _flag_seed_shape_matches(
                graph, seeds, scratch
            )
        given = given.groupBy("value").agg(
            F.min("kind").alias("kind"), lit(1.0).alias("confidence")
        )
        known = _bootstrap_identifiers(
            graph, SizedFrame.saved(given, scratch), caution, scratch
        )

        discovered = lookup_join(
            found.filter(col("kind") == CANDIDATE_KIND).drop("kind"),
            known,
            "value",
            "inner",
        )
        spans = valid.withColumns({"confidence": lit(1.0), "discovered": lit(False)})
        spans = spans.unionByName(discovered.withColumn("discovered", lit(True)))
        span = struct("kind", "start", "end", "confidence", "discovered").alias("span")
        place = array_position(lit(list(SEED_FORMATS)), col("kind"))
        listed = sort_array(collect_list(struct("start", place, span)))["span"]
        findings = SizedFrame.saved(spans.groupBy("doc").agg(listed.alias("spans")))
    return join_doc_results(docs, findings).withColumn(
        "spans", coalesce("spans", array())
    )


def _tokenize(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _bigram(first: Column, second: Column) -> Column:
    return concat(first, lit(" "), second)


def _build_pattern_graph(
    docs: DataFrame, found: DataFrame, caution: BootstrapThresholds, scratch: Scratch
) -> DataFrame:
    """The distinct edges between a ``pattern`` and a ``value``, for the patterns that could ever be trusted."""

    def last_two(words: Column) -> Column:
        last, other = (try_element_at(words, lit(place)) for place in (-1, -2))
        return array(last, _bigram(other, last))

    def first_two(words: Column) -> Column:
        return array(get(words, 0), _bigram(get(words, 0), get(words, 1)))

    cues = concat(
        evaluate_once(_tokenize("before"), last_two),
        evaluate_once(_tokenize("after"), first_two),
    )
    pattern = when(col("slot") < 2, _bigram(col("cue"), lit("_"))).otherwise(
        _bigram(lit("_"), col("cue"))
    )
    contexts = found.select("value", posexplode(cues).alias("slot", "cue")).filter(
        col("cue").isNotNull()
    )
    edges = scratch.save(
        contexts.groupBy(pattern.alias("pattern"), "cue", "value").count()
    )

    patterns = edges.groupBy("pattern", "cue").agg(
        count("*").alias("values"), F.sum("count").alias("mentions")
    )
    patterns = scratch.save(patterns.filter(col("values") > caution.min_support))
    occurrences = _count_cues(
        docs, SizedFrame.saved(patterns.select("cue").distinct(), scratch)
    )
    telling = patterns.join(occurrences, "cue").filter(
        col("mentions") >= caution.min_cue_rate * col("count")
    )
    telling = SizedFrame.saved(telling.select("pattern"), scratch)
    return scratch.save(
        lookup_join(edges.select("pattern", "value"), telling, "pattern", "inner")
    )


def _count_cues(docs: DataFrame, cues: SizedFrame) -> DataFrame:
    """The ``count`` of each ``cue``, a word or a pair of words, in the whole corpus."""
    words = docs.select(_tokenize("text").alias("words"))
    words = words.select("words", posexplode_outer("words").alias("place", "word"))
    following = get("words", col("place") + 1)
    phrases = words.select(
        explode(array("word", _bigram(col("word"), following))).alias("cue")
    )
    if cues.fits_broadcast:
        return phrases.join(cues.join_side, "cue", "left_semi").groupBy("cue").count()
    return phrases.groupBy("cue").count().join(cues.rows, "cue", "left_semi")


def _flag_seed_shape_matches(
    graph: DataFrame, seeds: DataFrame, scratch: Scratch
) -> DataFrame:
    """Mark each value that is a ``lookalike`` of a seed: as long, and with the same signs in the same places."""
    shape = regexp_replace("value", "[A-Za-z0-9]", "x").alias("shape")
    shapes = SizedFrame.saved(
        seeds.select(shape, lit(True).alias("lookalike")).distinct(), scratch
    )
    return scratch.save(
        lookup_join(graph.select("*", shape), shapes, "shape")
        .drop("shape")
        .fillna(False)
    )


def _bootstrap_identifiers(
    graph: DataFrame, seeds: SizedFrame, caution: BootstrapThresholds, scratch: Scratch
) -> SizedFrame:
    """The ``kind`` and ``confidence`` of every seed and discovered ``value``."""
    known = seeds
    is_evidence = col("confidence").isNotNull() | ~col("lookalike")
    for _ in range(caution.max_turns):
        patterns = (
            lookup_join(graph, known, "value")
            .groupBy("pattern")
            .agg(
                count("confidence").alias("support"),
                (F.sum("confidence") / (count_if(is_evidence) + 1)).alias("confidence"),
                mode("kind", deterministic=True).alias("kind"),
            )
        )
        patterns = patterns.withColumn("confidence", F.round("confidence", 9))
        trusted = (col("support") >= caution.min_support) & (
            col("confidence") >= caution.min_confidence
        )
        vouched = lookup_join(
            graph,
            SizedFrame.saved(patterns.filter(trusted), scratch),
            "pattern",
            "inner",
        )
        # The patterns around one mention overlap, so they are not independent witnesses: the best one counts.
        best = F.max(struct("confidence", "kind")).alias("best")
        values = (
            vouched.select(*seeds.rows.columns)
            .union(seeds.rows)
            .groupBy("value")
            .agg(best)
        )
        before = known
        known = SizedFrame.saved(values.select("value", "best.*"), scratch)
        if known.count == before.count:
            break
    return known
