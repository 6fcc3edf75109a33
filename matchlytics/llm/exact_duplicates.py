"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The index folder holds two Parquet tables. ``directory`` maps each ``slot``, the leading bits of a text's hash
key, to a ``bucket``. ``buckets`` is partitioned by bucket and has one entry per distinct text. Each bucket
covers one key range and is written by a single task. Texts with the same key form a collision chain and are
compared byte for byte, so hash collisions never affect the result. Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from matchlytics.llm.frames import null_to_empty, get_max_partition_bytes, workspace
from matchlytics.operators.joins import SizedFrame, skew_join
from matchlytics.scratch import Scratch, materialize

WHITESPACE = " \t\n\x0b\x0c\r"
KEY_BITS = 63
ENTRY_OVERHEAD_BYTES = 64
# Keys whose rows exceed this fraction of a bucket are pre-aggregated before repartitioning, to avoid skew.
HOT_KEY_SHARE = 1 / 16
# Keys are uniformly distributed, so only a few huge texts can overflow a bucket this far beyond the average depth.
EXTRA_DIRECTORY_DEPTH = 3
INDEX_ENTRY_SCHEMA = (
    "key bigint, content binary, keeper struct<brevity: int, unnamed: boolean, doc_id: bigint>, "
    "group_size bigint, chain_length bigint, bucket int"
)


def exact_duplicate_groups(
    docs: DataFrame,
    index_folder: str | None = None,
    earlier_index: str | None = None,
    bucket_bytes: int | None = None,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. Each
    group keeps its longest text, with ties broken by smallest id, nulls last. Repeated rows each count towards
    ``group_size`` and get the same result.

    Set ``index_folder`` to a new folder to persist the index. Pass that folder as ``earlier_index`` to
    deduplicate a new batch incrementally, without needing the previously indexed documents; the index must
    have been built with the same ``key_bits``. Fewer bits cause more collisions but do not change the result.
    ``bucket_bytes`` caps the bucket size and defaults to ``spark.sql.files.maxPartitionBytes``.
    """
    spark = docs.sparkSession
    texts = _normalise_docs(docs, key_bits)
    with workspace(spark) as scratch:
        folder = index_folder or (scratch / "index").path
        digests = scratch.save(
            texts.select(
                "doc_id",
                "key",
                _entry_size_bytes(),
                sha2("content", 256).alias("text_sha256"),
            )
        )
        entries = texts.select(
            "key", "content", "keeper", lit(1).cast("long").alias("group_size")
        )
        entry_sizes = digests.select("key", "weight")
        if earlier_index:
            existing_entries = spark.read.schema(INDEX_ENTRY_SCHEMA).parquet(
                f"{earlier_index}/buckets"
            )
            entries = entries.unionByName(existing_entries.select(*entries.columns))
            entry_sizes = entry_sizes.unionByName(
                existing_entries.select("key", _entry_size_bytes())
            )
        index = _write_index(
            entries,
            entry_sizes,
            folder,
            bucket_bytes or get_max_partition_bytes(spark),
            scratch,
        )
        keep_id = col("keeper.doc_id")
        return materialize(
            _lookup_entries(texts, digests, index, scratch).select(
                "doc_id",
                keep_id.alias("keep_id"),
                "group_size",
                keep_id.eqNullSafe(col("doc_id")).alias("kept"),
                "text_sha256",
            )
        )


def _normalise_docs(docs: DataFrame, key_bits: int) -> DataFrame:
    content = text = null_to_empty("text")
    for character in WHITESPACE:
        content = replace(content, lit(character))
    doc_id = col("doc_id").cast("long").alias("doc_id")
    sort_key = struct(
        (-length(text)).alias("brevity"),
        col("doc_id").isNull().alias("unnamed"),
        doc_id,
    )
    hash_key = shiftleft(
        shiftrightunsigned(xxhash64("content"), 64 - key_bits), KEY_BITS - key_bits
    )
    return docs.select(
        doc_id, content.cast("binary").alias("content"), sort_key.alias("keeper")
    ).withColumn("key", hash_key)


def _entry_size_bytes() -> Column:
    return (octet_length("content").cast("long") + ENTRY_OVERHEAD_BYTES).alias("weight")


def _directory_slot(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth).cast("int").alias("slot")


def _merge_entries(entries: DataFrame, *partition_cols: str) -> DataFrame:
    """Aggregate to one entry per distinct text, grouping on content as well as key to resolve hash collisions."""
    aggregations = F.min("keeper").alias("keeper"), F.sum("group_size").alias(
        "group_size"
    )
    return entries.groupBy(*partition_cols, "key", "content").agg(*aggregations)


def _write_index(
    entries: DataFrame,
    entry_sizes: DataFrame,
    folder: str,
    capacity: int,
    scratch: Scratch,
) -> DataFrame:
    is_hot = (count("*") > 1) & (F.sum("weight") > capacity * HOT_KEY_SHARE)
    load = when(is_hot, F.max("weight")).otherwise(F.sum("weight"))
    key_loads = scratch.save(
        entry_sizes.groupBy("key").agg(is_hot.alias("hot"), load.alias("load"))
    )
    hot_keys = SizedFrame.saved(key_loads.filter("hot").select("key"), scratch)
    if hot_keys.count:
        preaggregated = _merge_entries(
            entries.join(hot_keys.join_side, "key", "left_semi")
        )
        entries = entries.join(hot_keys.join_side, "key", "left_anti").unionByName(
            preaggregated
        )

    buckets = scratch.save(_split_buckets(key_loads, capacity))
    global_depth = buckets.agg(F.max("depth")).first()[0] or 0
    directory = SizedFrame.saved(_build_directory(buckets, global_depth), scratch)
    bucketed = (
        entries.select("*", _directory_slot(global_depth))
        .join(directory.join_side, "slot")
        .drop("slot", "depth")
    )
    deduplicated = _merge_entries(
        bucketed.repartitionById(1 << global_depth, "bucket"), "bucket"
    )
    index_entries = deduplicated.withColumn(
        "chain_length", count("*").over(Window.partitionBy("bucket", "key"))
    )
    index_entries.write.partitionBy("bucket").parquet(
        f"{folder}/buckets", compression="zstd"
    )
    directory.rows.write.parquet(f"{folder}/directory")
    return entries.sparkSession.read.schema(INDEX_ENTRY_SCHEMA).parquet(
        f"{folder}/buckets"
    )


def _split_buckets(key_loads: DataFrame, capacity: int) -> DataFrame:
    """Return the ``depth`` and key ``prefix`` of each bucket after recursively splitting those over capacity.

    Splitting starts from at least one bucket per core. A single aggregation computes the load of every prefix
    at every depth, so all splits are decided up front and no entry has to be moved twice.
    """
    total_load = key_loads.agg(F.sum("load")).first()[0] or 1
    min_depth = (
        key_loads.sparkSession.sparkContext.defaultParallelism - 1
    ).bit_length()
    max_depth = max(
        min_depth, math.ceil(math.log2(total_load / capacity)) + EXTRA_DIRECTORY_DEPTH
    )
    prefixes = (
        key_loads.groupBy(_directory_slot(max_depth))
        .agg(F.sum("load").alias("load"))
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy(
            "depth", expr(f"shiftright(slot, {max_depth} - depth)").alias("prefix")
        )
        .agg(F.sum("load").alias("load"))
        .withColumn(
            "parent_load",
            F.sum("load").over(Window.partitionBy("depth", shiftright("prefix", 1))),
        )
    )
    bucket_exists = (col("depth") == min_depth) | (col("parent_load") > capacity)
    should_split = (col("depth") < max_depth) & (col("load") > capacity)
    return prefixes.filter(bucket_exists & ~should_split).select("depth", "prefix")


def _build_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Map slots to buckets. Each bucket spans ``2 ** (global_depth - depth)`` slots and uses the first as its id."""
    num_slots = expr(f"shiftleft(1, {global_depth} - depth)")
    first_slot = col("prefix") * num_slots
    return buckets.select(
        explode(sequence(first_slot, first_slot + num_slots - 1)).alias("slot"),
        first_slot.alias("bucket"),
        "depth",
    )


def _lookup_entries(
    texts: DataFrame, digests: DataFrame, index: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join each document to its index entry.

    A chain length of one means all texts with that key compared equal when the index was built, so the hash
    key is a sufficient join key. Only documents with hash collisions are also joined on content.
    """
    output_cols = ["doc_id", "text_sha256", "keeper", "group_size"]
    collision_free = index.filter(col("chain_length") == 1).select(
        "key", "keeper", "group_size"
    )
    matched_by_key = skew_join(digests, collision_free, "key", "inner").select(
        *output_cols
    )
    collisions = SizedFrame.saved(index.filter(col("chain_length") > 1), scratch)
    if not collisions.count:
        return matched_by_key
    matched_by_content = texts.drop("keeper").join(
        collisions.join_side, ["key", "content"]
    )
    return matched_by_key.unionByName(
        matched_by_content.withColumn("text_sha256", sha2("content", 256)).select(
            *output_cols
        )
    )
