"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Tokenization needs no shuffle, and bin packing shuffles only chunk lengths. A full-length chunk is its own sequence.
Shorter chunks are hash-partitioned into shards of bounded size and packed with best-fit decreasing and local search.
Underfull bins are then repartitioned into new shards, so that bins from different shards can be merged.
"""

import math
import os
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from matchlytics.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
)
from matchlytics.llm.bin_search import best_fit_decreasing, improve_packing
from matchlytics.llm.frames import null_to_empty, workspace
from matchlytics.llm.tokens import TextEncoder
from matchlytics.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)
PLACEMENT_SCHEMA = "item long, length long, bin long, offset long, underfull boolean"
PACKING_ROUNDS = 3


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_file: str | None = None,
    keep_ids: bool = False,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Tokenize and chunk ``docs``, and assign each chunk a position in a sequence of at most ``capacity`` tokens.

    Each document is encoded as its token IDs followed by ``end_id``, so a null or empty text is one token. Documents
    longer than ``capacity`` are split into full-length chunks, of which only the first may be shorter. Duplicate
    rows are packed once per occurrence. ``tokenizer_file`` is read on the driver and defaults to a file in the
    directory named by the ``TOKENIZER_DIR`` environment variable.

    Returns one row per chunk: ``doc_id``, the zero-based chunk index ``piece``, its ``start`` in the document, its
    ``length``, the ``ids_crc32`` checksum of its token IDs as little-endian 32-bit integers, the ``sequence_id``, and
    its ``offset`` in that sequence, where chunks are contiguous from 0. With ``keep_ids``, the token bytes are
    included as ``ids`` for use by :func:`assemble_sequences`.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    chunk_documents = partial(
        _tokenize_and_chunk,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
        keep_ids=keep_ids,
    )
    with workspace(docs.sparkSession) as scratch:
        chunks = docs.select(
            col("doc_id").cast("long"), null_to_empty("text")
        ).mapInArrow(chunk_documents, PIECE_SCHEMA)
        chunks = scratch.save(chunks.withColumn("item", monotonically_increasing_id()))
        # A bin's ID is the ID of its first item. Every item starts in its own bin.
        pending = chunks.where(col("length") < capacity).select(
            "item", "length", col("item").alias("bin")
        )
        full_bin_dfs = []
        for round_idx in range(PACKING_ROUNDS):
            num_shards = max(1, math.ceil(pending.count() / shard_pieces))
            sharded = pending.withColumn(
                "shard", pmod(xxhash64("bin", lit(round_idx)), lit(num_shards))
            ).groupBy("shard")
            packed = scratch.save(
                sharded.applyInPandas(
                    lambda shard: _pack_shard(shard, capacity), PLACEMENT_SCHEMA
                )
            )
            full_bin_dfs.append(packed.where(~col("underfull")))
            pending = packed.where("underfull")
            if num_shards == 1:
                break
        placements = reduce(DataFrame.union, [*full_bin_dfs, pending]).select(
            "item", "bin", "offset"
        )
        placement_cols = coalesce("bin", "item").alias("sequence_id"), zeroifnull(
            "offset"
        ).alias("offset")
        result = chunks.join(placements, "item", "left")
        result = result.select(
            "doc_id", "piece", "start", "length", "ids_crc32", *placement_cols, "ids"
        )
        return materialize(result if keep_ids else result.drop("ids"))


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` as bytes and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    ).alias("ids")
    metadata_cols = col("parts.doc_id").alias("doc_ids"), col("parts.length").alias(
        "lengths"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids, *metadata_cols)
    )


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    capacity: int,
    end_id: int,
    keep_ids: bool,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_by_text_bytes(batches):
        encoder = encoder or TextEncoder(definition)
        token_ids, token_counts = encoder.encode(batch["text"])
        token_ids = np.insert(
            token_ids, lengths_to_offsets(token_counts)[1:], end_id
        ).astype("<u4")
        token_counts = token_counts + 1
        chunk_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        stop = (
            token_counts[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        )
        start = np.maximum(stop - capacity, 0)
        chunks = np.split(token_ids, lengths_to_offsets(stop - start)[1:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids_crc32": [zlib.crc32(chunk) for chunk in chunks],
                "ids": pa.array(
                    [chunk.tobytes() if keep_ids else None for chunk in chunks],
                    pa.binary(),
                ),
            }
        )


def _pack_shard(shard: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Merge the shard's existing bins with best-fit decreasing, then improve the packing by swapping items."""
    shard = shard.sort_values(["bin", "item"])
    item_ids = shard["item"].tolist()
    sizes = shard["length"].tolist()
    input_bins = [members.tolist() for members in shard.groupby("bin").indices.values()]
    bin_loads = [sum(sizes[member] for member in members) for members in input_bins]
    merged_bins = [
        [member for bin_idx in bin_group for member in input_bins[bin_idx]]
        for bin_group in best_fit_decreasing(bin_loads, capacity)
    ]
    rows = []
    for members in improve_packing(merged_bins, sizes, capacity):
        offset = 0
        load = sum(sizes[member] for member in members)
        for member in members:
            rows.append(
                (
                    item_ids[member],
                    sizes[member],
                    item_ids[members[0]],
                    offset,
                    load < capacity,
                )
            )
            offset += sizes[member]
    return pd.DataFrame(rows, columns=["item", "length", "bin", "offset", "underfull"])
