"""Near-duplicate detection using b-bit MinHash and locality-sensitive hashing (LSH).

Documents with identical shingle sets are collapsed into one node. Nodes with the same LSH band key share a bucket
and are compared in two passes. The first compares each member only with its bucket's most central node, which
connects most of a large group at linear cost. The second covers buckets that still span several components:
members outside the largest component are compared with all the others, block by block, so that no edge is lost.
Candidate pairs are filtered on packed 64-byte signatures. Texts are joined in only for the pairs that pass, and
every edge is verified against the full shingle sets.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from matchlytics.llm.frames import (
    DOCUMENT_KEY_TYPE,
    select_keyed_texts,
    join_doc_results,
    workspace,
)
from matchlytics.llm.minhash import MinHash
from matchlytics.operators.graph import connected_components
from matchlytics.operators.joins import SizedFrame, skew_join
from matchlytics.scratch import Scratch, materialize

SKETCH_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, n_shingles long, fingerprint binary, bands array<long>, signature array<long>"
REQUEST_SCHEMA = "tile long, node long, partners array<long>"
MAX_PRIORITY = 2**63 - 1
MEMBERS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 1_000_000
NEIGHBOURHOODS_PER_BLOCK = 8


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is ASCII-lowercased and split on ASCII whitespace. Its shingles are the distinct n-grams of
    ``shingle_words`` words; a shorter text forms a single shingle. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``, with a false negative rate below 1 in 100,000.
    ``component_id`` is the first ID in the document's connected component, and ``kept`` is true for that first
    document. A null or blank text has no shingles and is never linked.
    """
    groups = _assign_groups(docs, MinHash(shingle_words, threshold))
    is_kept = (col("doc") == col("first")).alias("kept")
    return groups.select(
        "doc.doc_id", "n_shingles", col("first.doc_id").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each :func:`near_duplicate_groups` group, with all columns. Repeated rows are kept once."""
    groups = _assign_groups(docs, MinHash(shingle_words, threshold))
    doc_counts = groups.groupBy(
        "doc", (col("doc") == col("first")).alias("kept")
    ).count()
    dropped_or_repeated = SizedFrame.saved(
        doc_counts.filter(~col("kept") | (col("count") > 1))
    )
    flagged_docs = join_doc_results(docs, dropped_or_repeated)
    deduplicated = flagged_docs.filter(col("kept").isNull())
    if not dropped_or_repeated.rows.filter("kept").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("kept").dropDuplicates(["doc"])
        )
    return deduplicated.select("row.*")


def _assign_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``doc`` key, its ``n_shingles`` and the key of the ``first`` document in its group."""
    with workspace(docs.sparkSession) as scratch:
        sketches = scratch.save(
            select_keyed_texts(docs).mapInArrow(minhash.sketch, SKETCH_SCHEMA)
        )
        nodes = scratch.save(
            sketches.filter(col("n_shingles") > 0)
            .groupBy("fingerprint")
            .agg(
                F.min("doc").alias("doc"),
                *(first(c).alias(c) for c in ("n_shingles", "bands", "signature")),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        candidates = scratch.save(_find_candidates(nodes, scratch))
        candidate_keys = SizedFrame.of(candidates.select("doc", "node")).join_side
        texts = scratch.save(
            select_keyed_texts(docs)
            .join(candidate_keys, "doc")
            .select("node", "text")
            .dropDuplicates(["node"])
        )

        def find_merges(
            candidate_pairs: DataFrame, active_nodes: DataFrame
        ) -> DataFrame:
            """Verify ``candidate_pairs`` and map the linked components of ``active_nodes`` to their merged labels."""
            num_blocks = math.ceil(
                (active_nodes.agg(F.sum("n_shingles")).first()[0] or 1)
                / SHINGLES_PER_BLOCK
            )
            requests = candidate_pairs.mapInArrow(
                partial(minhash.screen, blocks=num_blocks), REQUEST_SCHEMA
            )
            partners = array_distinct(flatten(collect_list("partners"))).alias(
                "partners"
            )
            node_texts = texts.join(active_nodes.select("node", "component"), "node")
            tiles = (
                requests.groupBy("node", "tile").agg(partners).join(node_texts, "node")
            )
            edges = tiles.groupBy("tile").applyInArrow(
                lambda tile: minhash.confirm(tile), "a long, b long"
            )
            return connected_components(scratch.save(edges)).toDF("component", "merged")

        singletons = candidates.withColumn("component", col("node"))
        components = scratch.save(
            _relabel_components(
                singletons,
                find_merges(_pair_with_centres(candidates, scratch), singletons),
            )
        )
        unresolved_members = scratch.save(_multi_component_buckets(components, scratch))
        unresolved_nodes = scratch.save(
            unresolved_members.select("node", "n_shingles", "component").distinct()
        )
        components = _relabel_components(
            components.select("node", "component"),
            find_merges(_pair_across_components(unresolved_members), unresolved_nodes),
        )

        labelled = nodes.join(components, "node", "left")
        labelled = scratch.save(
            labelled.select(
                "fingerprint", "doc", coalesce("component", "node").alias("group")
            )
        )
        first_by_group = scratch.save(
            labelled.groupBy("group").agg(F.min("doc").alias("first"))
        )
        first_by_fingerprint = scratch.save(
            skew_join(labelled, first_by_group, "group").select("fingerprint", "first")
        )
        grouped = skew_join(
            sketches.select("doc", "n_shingles", "fingerprint"),
            first_by_fingerprint,
            "fingerprint",
        )
        return materialize(
            grouped.select("doc", "n_shingles", coalesce("first", "doc").alias("first"))
        )


def _find_candidates(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the nodes that share an LSH bucket with another, with the ``size`` and key of each of those ``buckets``.

    Nodes with the same largest bucket get the same ``neighbourhood`` key, salted so that each key fills about a
    fixed fraction of a block. This co-locates their texts, so few have to be replicated to more than one tile.
    """
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    members = skew_join(node_buckets, scratch.save(bucket_sizes), "bucket", "inner")
    membership_aggs = collect_list(struct("size", "bucket")).alias("buckets"), F.sum(
        "size"
    ).alias("centrality")
    largest_bucket = array_max("buckets")
    num_salts = ceil(
        largest_bucket["size"]
        * col("n_shingles")
        * NEIGHBOURHOODS_PER_BLOCK
        / SHINGLES_PER_BLOCK
    )
    return (
        nodes.drop("bands", "fingerprint")
        .join(members.groupBy("node").agg(*membership_aggs), "node")
        .withColumn(
            "neighbourhood",
            xxhash64(largest_bucket["bucket"], pmod(xxhash64("node"), num_salts)),
        )
    )


def _pair_with_centres(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each bucket member with the member that has the most bucket collisions, which is likely the original."""
    members = candidates.select("node", "centrality", inline("buckets"))
    centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("centre")
    )
    pairs = skew_join(members, scratch.save(centres), "bucket", "inner")
    pairs = scratch.save(
        pairs.filter(col("node") != col("centre")).select("centre", "node").distinct()
    )
    left = candidates.select(
        col("node").alias("centre"), array(_member_struct(lit(0))).alias("hosts")
    )
    right = candidates.select(
        "node", array(_member_struct(lit(MAX_PRIORITY))).alias("guests")
    )
    return (
        skew_join(pairs, left, "centre").join(right, "node").select("hosts", "guests")
    )


def _multi_component_buckets(components: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of buckets that span several components, with their component's priority as ``standing``.

    The largest component has the highest priority, and ``strays`` counts the members outside it. Buckets with only
    two members are skipped because the first pass has already compared them.
    """
    members = components.select(
        "node",
        "n_shingles",
        "component",
        "signature",
        "neighbourhood",
        inline("buckets"),
    )
    members = members.filter(col("size") > 2)
    largest = F.max(struct("count", "component"))
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            largest["component"].alias("largest"),
            (F.sum("count") - largest["count"]).alias("strays"),
        )
        .filter(col("strays") > 0)
    )
    priority = when(col("component") == col("largest"), MAX_PRIORITY).otherwise(
        col("component")
    )
    return skew_join(
        members, scratch.save(unresolved_buckets), "bucket", "inner"
    ).withColumn("standing", priority)


def _pair_across_components(members: DataFrame) -> DataFrame:
    """Pair the members outside each bucket's largest component with all of the bucket's members.

    Both sides are split into blocks so that the block pairs are distributed across all tasks.
    """

    def replicate_blocks(
        df: DataFrame, side: str, size_col: str, other_side: str, other_size_col: str
    ) -> DataFrame:
        block_id = pmod(
            xxhash64("node"), ceil(col(size_col) / MEMBERS_PER_BLOCK)
        ).alias(f"{side}_block")
        other_block_ids = sequence(
            lit(0), ceil(col(other_size_col) / MEMBERS_PER_BLOCK) - 1
        )
        blocks = df.groupBy("bucket", other_size_col, block_id).agg(
            collect_list(_member_struct(col("standing"))).alias(side)
        )
        return blocks.withColumn(f"{other_side}_block", explode(other_block_ids))

    left = replicate_blocks(
        members.filter(col("standing") < MAX_PRIORITY),
        "hosts",
        "strays",
        "guests",
        "size",
    )
    right = replicate_blocks(members, "guests", "size", "hosts", "strays")
    return left.join(
        right.hint("merge"), ["bucket", "hosts_block", "guests_block"]
    ).select("hosts", "guests")


def _member_struct(priority: Column) -> Column:
    return struct(
        "node", priority.cast("long").alias("standing"), "signature", "neighbourhood"
    )


def _relabel_components(nodes: DataFrame, merges: DataFrame) -> DataFrame:
    merged = skew_join(nodes, merges, "component")
    return merged.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
