"""Stupid-backoff language model scores (Brants et al., 2007), computed as a join.

For each n-gram length, the documents are exploded into hashed n-grams, the count table is partitioned by that
hash, and the two are joined. The joined counts are shuffled back to their documents, where the scores are summed.
The model is never collected or broadcast, and no n-gram is pruned.

The data uses a columnar layout. The corpus is split into blocks of a few megabytes, and each row holds all the
distinct n-grams of one block in one shard of the count table. As a result, a very common n-gram is shuffled once
per block, an n-gram costs eight bytes instead of a whole row, and no document id is shuffled with it.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    try_divide,
)

from matchlytics.llm.arrays import (
    lengths_to_offsets,
    factorize,
    hash_tuples,
    hash_words,
    to_list_array,
    concat_ranges,
    run_start_mask,
    sort_and_group_hashes,
    slice_by_text_bytes,
)
from matchlytics.llm.frames import (
    ROW_NUMBER_BITS,
    null_to_empty,
    get_max_partition_bytes,
    workspace,
)
from matchlytics.scratch import materialize

BLOCK_SCHEMA = (
    "docs array<struct<doc_id: long, text: string, counted: boolean, scored: boolean>>"
)
NGRAM_SCHEMA = "shard long, block long, grams array<long>, counts array<int>"
JOINED_COUNTS_SCHEMA = "block long, shard long, totals array<long>"
SCORE_SUMS_SCHEMA = "doc_id long, n_words long, log10_score double, full_matches long, unknown_words long"
BLOCK_BYTES = 5 << 20
BLOCKS_PER_FILE = 8


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
) -> DataFrame:
    """Score each row of ``docs`` using the n-gram counts of ``corpus``, or of all the other rows if it is omitted.

    Texts are lowercased and split on ASCII whitespace. A word scores ``count(n-gram) / count(its context)`` for
    the longest observed n-gram of at most ``order`` words that ends in it, multiplied by ``penalty`` for each
    backoff step. An unknown word scores like a word seen once, with one more ``penalty``. A row's own n-grams are
    excluded from its counts (leave-one-out) so they cannot inflate its score; those of duplicate rows still count.

    Returns ``doc_id``, ``n_words``, the summed ``log10_score``, the number of words that needed no backoff
    (``full_matches``), the number of ``unknown_words``, and ``perplexity``. A null or blank text has no words,
    a score of 0 and a null perplexity.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError(
            "the order must be at least 1, and the penalty must lie above 0 and at most at 1"
        )
    input_df = _with_role_flags(docs, counted=corpus is None, scored=True)
    if corpus is not None:
        input_df = input_df.union(
            _with_role_flags(
                corpus.select("text", lit(None).alias("doc_id")),
                counted=True,
                scored=False,
            )
        )
    with workspace(docs.sparkSession) as scratch:
        blocks = input_df.mapInArrow(_split_into_blocks, BLOCK_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        )
        blocks = scratch.save(
            blocks, compression="zstd", maxRecordsPerFile=BLOCKS_PER_FILE
        )
        partition_id = shiftright("block", ROW_NUMBER_BITS)
        row_number = col("block") % (1 << ROW_NUMBER_BITS)
        shards, num_partitions = blocks.agg(count("*"), F.max(partition_id) + 1).first()
        # Shards and blocks are similar in size, so assign them round-robin; hash partitioning would skew the tasks.
        num_tasks = max(
            1,
            math.ceil(
                shards
                / max(1, get_max_partition_bytes(docs.sparkSession) // BLOCK_BYTES)
            ),
        )
        num_tasks = max(
            num_tasks, min(shards, docs.sparkSession.sparkContext.defaultParallelism)
        )

        def group_round_robin(df: DataFrame, key: str, index: Column) -> GroupedData:
            assigned_df = df.withColumn("task", (index % num_tasks).cast("int"))
            return assigned_df.repartitionById(num_tasks, "task").groupBy("task", key)

        joined_dfs = []
        for length in range(order, 0, -1):
            ngrams = blocks.mapInArrow(
                partial(_explode_ngrams, length=length, shards=shards), NGRAM_SCHEMA
            )
            totals = group_round_robin(ngrams, "shard", col("shard")).applyInArrow(
                _count_and_join, JOINED_COUNTS_SCHEMA
            )
            joined_dfs.append(
                scratch.save(totals, compression="zstd").withColumn(
                    "length", lit(length)
                )
            )
        block_index = row_number * num_partitions + partition_id
        score_sums = group_round_robin(blocks, "block", block_index).cogroup(
            group_round_robin(reduce(DataFrame.union, joined_dfs), "block", block_index)
        )
        score_sums = score_sums.applyInArrow(
            lambda block, totals: _sum_scores(block, totals, order, penalty),
            SCORE_SUMS_SCHEMA,
        )
        return materialize(
            score_sums.withColumn(
                "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
            )
        )


def _with_role_flags(docs: DataFrame, counted: bool, scored: bool) -> DataFrame:
    role_flags = lit(counted).alias("counted"), lit(scored).alias("scored")
    return docs.select(col("doc_id").cast("long"), null_to_empty("text"), *role_flags)


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_slice in slice_by_text_bytes(batches, BLOCK_BYTES):
        yield pa.record_batch(
            {
                "docs": to_list_array(
                    batch_slice.to_struct_array(), [0, len(batch_slice)]
                )
            }
        )


class _TokenBlock:
    """The concatenated word hashes of a block of documents. All methods return arrays aligned with the words."""

    def __init__(self, docs: pa.StructArray):
        self.words, self.n_words = hash_words(pc.utf8_lower(docs.field("text")))
        self.owners = np.repeat(np.arange(len(docs), dtype=np.int32), self.n_words)
        self.places = concat_ranges(np.zeros(len(docs), np.int64), self.n_words)
        self.counted = docs.field("counted").to_numpy(zero_copy_only=False)

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram that ends at each word, padding with 0 at the start of a text."""
        lagged = (
            np.where(self.places >= lag, np.roll(self.words, lag), 0)
            for lag in range(length)
        )
        return hash_tuples(lagged, len(self.words))

    def lookups(self, length: int) -> np.ndarray:
        """Return the n-grams to look up. Unigrams also need their context, the empty n-gram, which counts all words."""
        return (
            np.concatenate([self.grams(0), self.grams(1)])
            if length == 1
            else self.grams(length)
        )

    def counts_elsewhere(self, length: int, totals: np.ndarray) -> np.ndarray:
        """Map the ``totals`` of the sorted distinct :meth:`lookups` to each word, excluding its own document's counts."""
        order, is_ngram_start = sort_and_group_hashes(self.lookups(length))
        doc_indices = self.owners.take(order, mode="wrap")
        doc_counts = np.diff(
            np.flatnonzero(is_ngram_start | run_start_mask(doc_indices)),
            append=len(order),
        )
        counts = np.empty(len(order), np.int64)
        counts[order] = (
            totals[np.cumsum(is_ngram_start) - 1]
            - np.repeat(doc_counts, doc_counts) * self.counted[doc_indices]
        )
        return counts.reshape(-1, len(self.words))


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their partial counts, partitioned into shards by hash."""
    for batch in batches:
        for block_id, docs in zip(batch["block"], batch["docs"]):
            block = _TokenBlock(docs.values)
            lookups = block.lookups(length)
            ngrams, counts = np.unique(lookups, return_counts=True)
            uncounted_ngrams = np.sort(
                lookups[~np.resize(block.counted[block.owners], len(lookups))]
            )
            counts -= np.bincount(
                np.searchsorted(ngrams, uncounted_ngrams), minlength=len(ngrams)
            )
            shard, shard_sizes = np.unique(
                (ngrams >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32),
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "shard": shard.astype(np.int64),
                    "block": pa.repeat(block_id, len(shard)),
                    "grams": to_list_array(
                        ngrams.view(np.int64), lengths_to_offsets(shard_sizes)
                    ),
                    "counts": to_list_array(
                        counts.astype(np.int32), lengths_to_offsets(shard_sizes)
                    ),
                }
            )


def _count_and_join(shard: pa.Table) -> pa.Table:
    """Build one shard of the count table and join it to each block's n-grams in that shard.

    Both sides come from the same rows, so the aggregation and the join share one shuffle.
    """
    ngram_codes, num_distinct = factorize(pc.list_flatten(shard["grams"]).to_numpy())
    count_table = np.bincount(
        ngram_codes, pc.list_flatten(shard["counts"]).to_numpy(), num_distinct
    ).astype(np.int64)
    totals = to_list_array(
        count_table[ngram_codes],
        lengths_to_offsets(pc.list_value_length(shard["grams"]).to_numpy()),
    )
    return pa.table(
        {"block": shard["block"], "shard": shard["shard"], "totals": totals}
    )


def _sum_scores(
    block_row: pa.Table, joined_counts: pa.Table, order: int, penalty: float
) -> pa.Table:
    docs = block_row["docs"][0].values
    block = _TokenBlock(docs)
    # counts[n] holds the count of the n-gram that ends at each word.
    counts = np.zeros((order + 1, 0))
    if len(block.words):
        joined_counts = joined_counts.sort_by("shard")
        totals_by_length = (
            pc.list_flatten(joined_counts.filter(pc.field("length") == n)["totals"])
            for n in range(1, order + 1)
        )
        counts = np.vstack(
            [
                block.counts_elsewhere(n, totals.to_numpy())
                for n, totals in enumerate(totals_by_length, 1)
            ]
        )
    max_order = np.minimum(block.places + 1, order)
    matched_order = np.minimum((counts[1:] > 0).sum(axis=0), max_order)
    word_indices = np.arange(len(matched_order))
    ngram_counts = np.where(
        matched_order > 0, counts[matched_order, word_indices], 1
    ).clip(min=1)
    context_counts = np.where(
        matched_order > 1, counts[matched_order - 1, word_indices - 1], counts[0]
    ).clip(min=ngram_counts)
    scores = np.log10(ngram_counts / context_counts) + (
        max_order - matched_order
    ) * np.log10(penalty)
    score_sums = {
        "doc_id": docs.field("doc_id"),
        "n_words": block.n_words,
        "log10_score": np.bincount(block.owners, scores, len(docs)).astype(float),
        "full_matches": np.bincount(
            block.owners[matched_order == max_order], minlength=len(docs)
        ),
        "unknown_words": np.bincount(
            block.owners[matched_order == 0], minlength=len(docs)
        ),
    }
    return pa.table(score_sums).filter(docs.field("scored"))
