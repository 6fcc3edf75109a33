"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

Spark computes the n-gram and Kneser-Ney continuation counts. The size-capped tables are converted to sorted hash
arrays and shipped to the executors. Scoring reads every character of every text and requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    right,
    substring,
    xxhash64,
)

from matchlytics.llm.arrays import to_list_array, slice_by_text_bytes
from matchlytics.llm.frames import document_key, join_doc_results, workspace
from matchlytics.llm.kneser_ney import KneserNeyModel, iter_char_ngrams
from matchlytics.operators.joins import SizedFrame
from matchlytics.operators.selection import top_k_per_group

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
CALIBRATION_FOLDS = 4
SAMPLING_HASH_RANGE = 1 << 53
# Cross-entropy is mostly noise for texts much shorter than this, so they get a wider tolerance.
SHORT_TEXT_CHARS = 100
# Bounds on the rejection threshold, in excess bits per character, in case calibration data is homogeneous or noisy.
TOLERANCE_BOUNDS = (1.0, 4.0)
INVERSE_TEMPERATURE_GRID = np.geomspace(0.05, 5, 21)


@dataclass(frozen=True)
class LanguageIdentifier:
    """The fitted model returned by :func:`train_language_identifier`.

    It is serialized to the executors, so it uses no project code outside this package.
    """

    languages: Sequence[str]
    models: Sequence[KneserNeyModel]
    order: int
    usual_entropy: np.ndarray
    tolerance: float = np.inf
    sharpness: float = 1.0

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits, and ``rejected``.

        A rejected text still gets its closest language, but the fit is too poor to be reliable. A text that is null
        or has no letters is labelled ``und`` and rejected, with score 0 and null cross-entropy. If no languages
        were trained, every text is ``und``. Ties are broken alphabetically.
        """

        @arrow_udf(PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = slice_by_text_bytes(
                [pa.record_batch({"text": texts.fill_null("")})]
            )
            return pa.concat_arrays([self._judge(batch["text"]) for batch in batches])

        return predict_language(text)

    def _entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text (rows) and model (columns), and each text's character count."""
        bits = np.zeros((len(texts), len(self.models)))
        char_counts = np.zeros(len(texts))
        for chunk in iter_char_ngrams(texts.to_pylist(), self.order):
            starts = np.flatnonzero(np.diff(chunk.owners, prepend=-1))
            text_indices = chunk.owners[starts]
            char_counts[text_indices] += np.diff(starts, append=len(chunk.owners))
            for model_index, model in enumerate(self.models):
                bits[text_indices, model_index] += np.add.reduceat(
                    model.bits(chunk.grams)[chunk.occurrences], starts
                )
        char_counts = char_counts.clip(min=1)
        return bits / char_counts[:, None], char_counts

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        entropies, char_counts = self._entropies(texts)
        if self.models:
            predicted_langs = np.array(self.languages, object)[entropies.argmin(axis=1)]
            scores = _posteriors(entropies, char_counts, self.sharpness).max(axis=1)
            is_outlier = self._excess(entropies, char_counts) > self.tolerance
        else:
            predicted_langs = UNDETERMINED
            scores = 0.0
            is_outlier = False
        has_prediction = has_letter & bool(self.models)
        fields = {
            "lang_pred": pa.array(
                np.where(has_prediction, predicted_langs, UNDETERMINED), pa.string()
            ),
            "score": np.where(has_prediction, scores, 0.0),
            "cross_entropy": pa.array(
                entropies.min(axis=1, initial=np.inf), mask=~has_prediction
            ),
            "rejected": ~has_letter | is_outlier,
        }
        return pa.record_batch(fields).to_struct_array()

    def _excess(self, entropies: np.ndarray, char_counts: np.ndarray) -> np.ndarray:
        """Return the best language's cross-entropy above its baseline, scaled down for noisy short texts."""
        baseline = self.usual_entropy[entropies.argmin(axis=1)]
        return (entropies.min(axis=1) - baseline) / np.sqrt(
            1 + SHORT_TEXT_CHARS / char_counts
        )

    def _measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches):
            entropies, char_counts = self._entropies(batch["text"])
            entropy_lists = to_list_array(
                entropies.ravel(), np.arange(len(batch) + 1) * len(self.models)
            )
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "entropies": entropy_lists,
                    "chars": char_counts,
                }
            )

    def calibrated(
        self, held_out: DataFrame, false_rejection_rate: float
    ) -> LanguageIdentifier:
        """Return a copy with scores and rejection threshold calibrated on a bounded table of ``lang`` and ``text``."""
        table = held_out.mapInArrow(
            self._measure, "lang string, entropies array<double>, chars double"
        ).toArrow()
        if not table:
            return self
        entropies = (
            pc.list_flatten(table["entropies"]).to_numpy().reshape(len(table), -1)
        )
        char_counts = table["chars"].to_numpy()
        labels = pc.index_in(table["lang"], pa.array(self.languages)).to_numpy()
        row_indices = np.arange(len(table))
        label_entropies = entropies[row_indices, labels]
        # A language without calibration texts has no baseline entropy to compare against.
        baselines = [
            np.median(label_entropies[labels == i]) if i in labels else np.inf
            for i in range(len(self.models))
        ]
        with_baselines = replace(self, usual_entropy=np.array(baselines))
        tolerance = np.quantile(
            with_baselines._excess(entropies, char_counts),
            1 - false_rejection_rate,
            method="higher",
        )

        def log_loss(inverse_temperature: float) -> float:
            return -np.log(
                _posteriors(entropies, char_counts, inverse_temperature)[
                    row_indices, labels
                ].clip(min=1e-4)
            ).mean()

        inverse_temperature = min(INVERSE_TEMPERATURE_GRID, key=log_loss)
        return replace(
            with_baselines,
            tolerance=float(np.clip(tolerance, *TOLERANCE_BOUNDS)),
            sharpness=float(inverse_temperature),
        )


def train_language_identifier(
    labelled: DataFrame,
    order: int = 4,
    sample_docs: int = 8000,
    max_grams: int = 100_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train a language identifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    About ``sample_docs`` rows per language are sampled by hashing ``doc_id`` and text, or all rows if there are
    fewer. Three quarters train the models, each of which keeps its ``max_grams`` most frequent n-grams per
    length. The rest calibrate the score and the rejection threshold, so that at most about ``false_rejection_rate``
    of in-distribution texts are rejected. Without calibration rows, only texts with no letters are rejected.
    """
    if order < 2:
        raise ValueError("a character model needs an order of 2 or more")
    labelled = labelled.select("doc_id", "text", col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    with workspace(labelled.sparkSession) as scratch:
        lang_counts = SizedFrame.saved(labelled.groupBy("lang").count(), scratch)
        uniform_hash = (
            pmod(xxhash64("doc_id", "text"), lit(SAMPLING_HASH_RANGE))
            / SAMPLING_HASH_RANGE
        )
        # Duplicate texts land in the same fold. Languages with very few texts use all of them for training.
        is_held_out = (pmod(F.hash("text"), lit(CALIBRATION_FOLDS)) == 0) & (
            col("count") >= 20
        )
        sample = scratch.save(
            labelled.join(lang_counts.join_side, "lang")
            .filter(
                (uniform_hash * col("count") < sample_docs)
                & col("text").rlike(r"\p{L}")
            )
            .select("lang", "text", is_held_out.alias("calibrates"))
        )
        highest_order_counts = sample.filter(~col("calibrates")).mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram string, count long"
        )
        counts = _with_continuation_counts(
            scratch.save(highest_order_counts), order
        ).withColumn("length", F.length("gram"))
        top_grams = top_k_per_group(
            counts, ["lang", "length"], [desc("count"), col("gram")], max_grams
        )
        counts_by_language = defaultdict(dict)
        for language, gram, count in top_grams.select(
            "lang", "gram", "count"
        ).collect():
            counts_by_language[language][gram] = count
        models = {
            language: KneserNeyModel.from_counts(counts_by_language[language])
            for language in sorted(counts_by_language)
        }
        identifier = LanguageIdentifier(
            list(models), list(models.values()), order, np.zeros(len(models))
        )
        held_out = sample.filter(col("calibrates") & col("lang").isin(list(models)))
        return identifier.calibrated(held_out, false_rejection_rate)


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return the rows of ``docs`` that ``identifier`` does not reject, preserving all columns."""
    with workspace(docs.sparkSession):
        rejected_docs = docs.filter(identifier.identify()["rejected"])
        rejected_keys = SizedFrame.saved(
            rejected_docs.select(document_key(), lit(True).alias("rejected")).distinct()
        )
    return (
        join_doc_results(docs, rejected_keys)
        .filter(col("rejected").isNull())
        .select("row.*")
    )


def _posteriors(
    entropies: np.ndarray, char_counts: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    """Return a softmax over languages. Characters are not independent, so logits scale with the square root of length."""
    odds = np.exp(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * inverse_temperature
        * np.sqrt(char_counts)[:, None]
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            for chunk in iter_char_ngrams(texts, order):
                counts = np.bincount(chunk.occurrences)
                grams = pa.array(chunk.spelled(), pa.string())
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "gram": grams,
                        "count": counts,
                    }
                )


def _with_continuation_counts(highest_order_counts: DataFrame, order: int) -> DataFrame:
    """Sum the highest-order counts and add continuation counts (distinct preceding characters) for lower orders."""
    suffixes = explode(
        array(*(right("gram", lit(length)) for length in range(2, order + 1)))
    )
    distinct_suffixes = highest_order_counts.select(
        "lang", suffixes.alias("gram")
    ).distinct()
    continuations = distinct_suffixes.select(
        "lang", substring("gram", 2, order).alias("gram"), lit(1).alias("count")
    )
    return (
        highest_order_counts.unionByName(continuations)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
