"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams, up to length `MAX_NGRAM_LENGTH`, that two texts have in
common, normalised so that self-similarity is 1 (the blended-spectrum presence kernel).
The Nyström method restricts the model to a small set of landmark texts, and a one-vs-rest
regression is fitted for each language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetmix.llm.batches import (
    Columns,
    add_batch_columns,
    arrow_schema,
    to_record_batch,
    split_batches,
)
from fleetmix.llm.ngrams import GAP, TextSection, iter_normalised_sections
from fleetmix.llm.training import sample_per_label
from fleetmix.operators.lineage import materialize
from fleetmix.sources.paths import scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_BUCKET_BITS = 18
_NUM_BUCKETS = 2**_BUCKET_BITS
_BATCH_BYTES = 2**16
_LETTER_PATTERN = r"\pL"
_MOMENTS_SCHEMA = "row int, column int, value double"

# Smoothing term in the confidence denominator. Keeps confidence low for texts unlike any landmark.
_DOUBT = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and a weight matrix indexed by n-gram bucket and language.

    The kernel is an inner product of presence vectors, so the landmark vectors are premultiplied by
    their coefficients into `weights`. Scoring a batch then takes a single matrix product.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language and a confidence for each text.

        Confidence is the top language's share of the total positive score. It is scaled down when
        most of the text's n-grams do not occur in any landmark.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        presence, buckets = presence_vectors(texts)
        weights = self.weights[buckets]
        scores = (presence @ weights).astype(np.float64)
        ngram_coverage = np.square(presence) @ (weights[:, 0] != 0)
        confidence = scores.clip(0).max(axis=1) / (scores.clip(0).sum(axis=1) + _DOUBT)
        confidence *= np.minimum(2 * ngram_coverage, 1)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        label_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            confidence * has_letter,
        )


def fit_language_model(
    examples: DataFrame,
    texts_per_language: int = 2000,
    landmarks: int = 256,
    ridge: float = 0.03,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling up to `texts_per_language` full texts per language.

    Rows with no language or no letters are ignored, and duplicate texts count once. Landmarks are
    selected round-robin across languages, so `landmarks` should be several times the language count.
    """
    with scratch_scope():
        sample_df = sample_per_label(examples, "lang", "text", texts_per_language)
        sample_df = materialize(
            sample_df.filter(sample_df["text"].rlike(_LETTER_PATTERN))
        )
        landmarks_df = sample_df.orderBy("place", "lang").limit(landmarks)
        landmark_table = add_batch_columns(
            landmarks_df, _extract_bucket_sets, "buckets array<int>", keep=["lang"]
        ).toArrow()
        languages = tuple(sorted(set(landmark_table["lang"].to_pylist())))
        if not languages:
            return LanguageModel((), np.zeros((0, 0)))
        bucket_sets = [cell.values.to_numpy() for cell in landmark_table["buckets"]]
        gram, targets = _kernel_moments(sample_df, bucket_sets, languages)

    vectors, buckets = _unit_vectors(*_entries(bucket_sets), len(bucket_sets))
    coefficients, *_ = np.linalg.lstsq(
        gram + ridge * (vectors @ vectors.T), targets, rcond=1e-10
    )
    weights = np.zeros((_NUM_BUCKETS, len(languages)), np.float32)
    weights[buckets] = vectors.T @ coefficients.astype(np.float32)
    return LanguageModel(languages, weights)


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the `keep` columns plus `lang_pred` and a `score` in [0, 1], using the full `text`.

    Null texts and texts without letters get `und` with score 0, as does every text if the model
    had no training data. Ties resolve to the first language in sorted order.
    """
    added_schema = "lang_pred string, score double"
    return add_batch_columns(
        docs, model.predict, added_schema, keep=keep, batch_bytes=_BATCH_BYTES
    )


def presence_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one L2-normalised n-gram presence vector per text, and the bucket of each column.

    The inner product of two rows is the kernel value for those texts.
    """
    section_vectors = (
        _unit_vectors(s.rows, _ngram_buckets(s), len(texts))
        for s in iter_normalised_sections(texts)
    )
    return reduce(_merge_section_vectors, section_vectors)


def _ngram_buckets(section: TextSection) -> np.ndarray:
    buckets = np.stack(
        [section.buckets(n + 1, _BUCKET_BITS) for n in range(MAX_NGRAM_LENGTH)]
    )
    buckets[0, section.data == GAP] = _NUM_BUCKETS
    for n in range(1, MAX_NGRAM_LENGTH):
        buckets[n, section.overruns(n + 1)] = _NUM_BUCKETS
    return buckets


def _merge_section_vectors(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge per-section presence vectors into one vector per text."""
    vectors, buckets = map(np.hstack, zip(*parts))
    rows, columns = np.nonzero(vectors)
    return _unit_vectors(rows, buckets[columns], len(vectors))


def _unit_vectors(
    rows: np.ndarray, buckets: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build L2-normalised presence vectors from (row, bucket) pairs.

    Only buckets that occur get a column. Bucket `_NUM_BUCKETS` is a sentinel for "no n-gram".
    """
    is_used = np.zeros(_NUM_BUCKETS + 1, bool)
    is_used[buckets] = True
    used_buckets = np.flatnonzero(is_used[:-1])
    bucket_to_column = np.empty(_NUM_BUCKETS + 1, np.int32)
    bucket_to_column[used_buckets], bucket_to_column[-1] = np.arange(
        len(used_buckets)
    ), len(used_buckets)
    presence = np.zeros((texts, len(used_buckets) + 1), bool)
    presence.ravel()[bucket_to_column.take(buckets) + rows * presence.shape[1]] = True
    vectors = presence[:, :-1].astype(np.float32)
    vectors /= np.sqrt(vectors.sum(axis=1, keepdims=True).clip(1))
    return vectors, used_buckets


def _extract_bucket_sets(texts: pa.Array) -> Columns:
    presence, buckets = presence_vectors(texts)
    return [[buckets[row > 0].astype(np.int32) for row in presence]]


def _entries(bucket_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(
        np.arange(len(bucket_sets)), [len(buckets) for buckets in bucket_sets]
    )
    return rows, np.concatenate(bucket_sets)


def _kernel_moments(
    sample_df: DataFrame, bucket_sets: list[np.ndarray], languages: tuple[str, ...]
) -> list[np.ndarray]:
    """Compute K'K and K'Y for the sample-by-landmark kernel matrix K and one-hot labels Y."""
    num_landmarks = len(bucket_sets)
    schema = arrow_schema(_MOMENTS_SCHEMA)
    shape = num_landmarks, num_landmarks + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmark_presence = np.zeros((_NUM_BUCKETS, num_landmarks), bool)
        landmark_presence[_entries(bucket_sets)[::-1]] = True
        norms = np.sqrt([len(buckets) for buckets in bucket_sets])
        sums = np.zeros(shape)
        for batch in split_batches(batches, "text", 4 * _BATCH_BYTES):
            presence, buckets = presence_vectors(batch["text"])
            kernels = presence @ landmark_presence[buckets].astype(np.float32) / norms
            one_hot_labels = np.asarray(batch["lang"])[:, None] == np.array(
                languages, object
            )
            sums += kernels.T @ np.hstack([kernels, one_hot_labels])
        yield to_record_batch([*np.nonzero(sums), sums[sums != 0]], schema)

    num_partitions = sample_df.sparkSession.sparkContext.defaultParallelism
    partial_sums_df = sample_df.repartition(num_partitions).mapInArrow(
        compute_partial_sums, _MOMENTS_SCHEMA
    )
    rows, columns, values = (
        partial_sums_df.groupBy("row", "column").sum("value").toArrow().columns
    )
    moments = np.zeros(shape)
    moments[rows.to_numpy(), columns.to_numpy()] = values.to_numpy()
    return np.hsplit(moments, [num_landmarks])
