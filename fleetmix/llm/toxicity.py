"""Toxicity scoring with a fastText-style bag-of-subwords classifier (Joulin et al., EACL 2017).

Each word is represented by itself and its character n-grams, so an unseen misspelling still shares
most of its embeddings with the original word. A text is the mean of its subword embeddings, which
a linear softmax layer classifies. The embeddings and the softmax layer are trained jointly.

Abusive words are a small fraction of a text, so mean pooling would dilute their signal. Therefore
only subwords significantly associated with toxic texts get their own embedding. All others share
a single out-of-vocabulary embedding.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmix.functions.sql import aliased_exprs
from fleetmix.llm.arrays import change_mask
from fleetmix.llm.batches import (
    Columns,
    add_batch_columns,
    arrow_schema,
    map_batches,
    to_record_batch,
    split_batches,
)
from fleetmix.llm.ngrams import GAP, iter_normalised_sections
from fleetmix.llm.softmax import BagClassifier, Bags, train_bag_classifier
from fleetmix.llm.training import sample_per_label
from fleetmix.llm.words import span_hashes
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize_with_metrics
from fleetmix.sources.paths import scratch_scope

MAX_NGRAM_LENGTH = 7

_BUCKET_BITS = 22
_NUM_BUCKETS = 2**_BUCKET_BITS
_BATCH_BYTES = 2**17
_SHARED_VECTOR_INDEX = 0
_FREQUENCY_SCHEMA = "bucket int, clean bigint, toxic bigint"

# Smooth each mean with this many neutral subwords, so one word cannot dominate a very short text.
_NEUTRAL_SUBWORDS = 1000

# To get its own embedding, a subword must reach both this lift (its rate in toxic texts over its
# rate in clean texts) and this G-test statistic.
_MIN_LIFT = 8
_MIN_G_STATISTIC = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier and the hash buckets of the subwords that have their own embedding."""

    vocabulary: np.ndarray
    classifier: BagClassifier

    def score(self, texts: pa.Array) -> Columns:
        """Return the probability that each text is toxic."""
        return [
            self.classifier.probabilities(build_subword_bags(texts, self.vocabulary))[
                :, 1
            ]
        ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 10_000,
    max_entries: int = 2_000_000,
) -> ToxicityModel:
    """Train on the `text` of `docs`, joined by `doc_id` to the `toxic` label (0 or 1) in `labels`.

    Samples at most `texts_per_class` full texts per class and deduplicates them. The most
    discriminative subwords are added to the vocabulary until they account for `max_entries` bag
    entries in the sample, which bounds training memory. Null texts and other labels are ignored.
    """
    sampled_labels = sample_per_label(
        labels.filter("toxic IN (0, 1)"), "toxic", "doc_id", texts_per_class
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    with scratch_scope():
        labelled_docs = lookup_join(
            docs.select("doc_id", "text").dropna(), sampled_labels, ["doc_id"], "inner"
        )
        sample = materialize_with_metrics(
            labelled_docs.select("text", "toxic").distinct(),
            toxic="count_if(toxic = 1)",
        )
        examples = sample.frame.repartition(num_partitions)
        num_toxic = sample.metrics["toxic"]
        vocabulary = _select_discriminative_subwords(
            examples, sample.rows - num_toxic, num_toxic, max_entries
        )
        encoded = map_batches(
            examples.select("*", *aliased_exprs(order="xxhash64(text, toxic)")),
            lambda b: [
                b["order"],
                b["toxic"],
                *build_subword_bags(b["text"], vocabulary).to_arrow(),
            ],
            "order bigint, toxic int, items array<int>, shares array<float>",
            batch_bytes=_BATCH_BYTES,
        )
        table = encoded.toArrow().sort_by("order")
    bags = Bags.from_arrow(table["items"], table["shares"])
    classifier = train_bag_classifier(
        bags, table["toxic"].to_numpy(), len(vocabulary) + 1
    )
    return ToxicityModel(vocabulary, classifier)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the `keep` columns plus `score`, the probability that the full `text` is toxic.

    Null and empty texts score the same as texts with only neutral words. A model fitted without
    usable training data returns 0.5.
    """
    return add_batch_columns(
        docs, model.score, "score double", keep=keep, batch_bytes=_BATCH_BYTES
    )


def iter_subword_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hash buckets for all words and their character n-grams.

    N-grams have length 3 to `MAX_NGRAM_LENGTH` and include the separators on both sides of a word.
    """
    for section in iter_normalised_sections(texts):
        is_letter = section.data != GAP
        starts, ends = (np.flatnonzero(np.diff(is_letter)) + 1).reshape(-1, 2).T
        word_buckets = span_hashes(section.data, starts, ends) >> np.uint64(
            64 - _BUCKET_BITS
        )
        yield section.rows[starts], word_buckets.view(np.int64)

        within_word = np.ones(len(is_letter), bool)
        for n in range(3, MAX_NGRAM_LENGTH + 1):
            within_word &= np.roll(is_letter, 2 - n)
            positions = np.flatnonzero(within_word)
            yield section.rows.take(positions), section.buckets(n, _BUCKET_BITS).take(
                positions
            )


def build_subword_bags(texts: pa.Array, vocabulary: np.ndarray) -> Bags:
    """Return each text's embedding indices and pooling weights. `vocabulary[i]` maps to `i + 1`."""
    in_vocabulary = np.zeros(_NUM_BUCKETS, bool)
    in_vocabulary[vocabulary] = True
    num_vectors = len(vocabulary) + 1
    text_rows = np.arange(len(texts) + 1)
    bag_sizes = _NEUTRAL_SUBWORDS
    flat_indices = [text_rows[:-1] * num_vectors + _SHARED_VECTOR_INDEX]
    for rows, buckets in iter_subword_buckets(texts):
        bag_sizes += np.diff(np.searchsorted(rows, text_rows))
        matches = np.flatnonzero(in_vocabulary.take(buckets))
        flat_indices.append(
            rows[matches] * num_vectors
            + np.searchsorted(vocabulary, buckets[matches])
            + 1
        )

    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, items = np.divmod(flat_indices, num_vectors)
    counts[items == _SHARED_VECTOR_INDEX] += bag_sizes - np.bincount(
        rows, counts
    ).astype(np.int64)
    return Bags(items, counts / bag_sizes[rows], np.searchsorted(rows, text_rows))


def _select_discriminative_subwords(
    examples: DataFrame, num_clean: int, num_toxic: int, max_entries: int
) -> np.ndarray:
    """Return the sorted hash buckets most strongly associated with toxic texts."""
    schema = arrow_schema(_FREQUENCY_SCHEMA)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _NUM_BUCKETS), np.int32)
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            flat_indices = [
                _sorted_unique(rows * _NUM_BUCKETS + ids)
                for rows, ids in iter_subword_buckets(batch["text"])
            ]
            rows, buckets = np.divmod(
                _sorted_unique(np.concatenate(flat_indices)), _NUM_BUCKETS
            )
            labels = batch["toxic"].to_numpy()[rows]
            np.add.at(counts.ravel(), labels * _NUM_BUCKETS + buckets, np.int32(1))
        seen_buckets = np.flatnonzero(counts.any(axis=0))
        yield to_record_batch([seen_buckets, *counts[:, seen_buckets]], schema)

    by_bucket = examples.mapInArrow(count_doc_frequencies, _FREQUENCY_SCHEMA).groupBy(
        "bucket"
    )
    totals = by_bucket.agg(*aliased_exprs(clean="sum(clean)", toxic="sum(toxic)"))
    candidates = totals.filter(
        f"toxic > 1 AND toxic * {num_clean} >= {_MIN_LIFT} * clean * {num_toxic}"
    )
    buckets, *doc_freqs = (column.to_numpy() for column in candidates.toArrow().columns)
    doc_freqs = np.stack(doc_freqs, axis=1)
    g_scores = _g_statistic(doc_freqs, np.array([num_clean, num_toxic]))
    order = np.lexsort((buckets, -g_scores))
    within_limit = np.cumsum(doc_freqs[order].sum(axis=1)) <= max_entries
    return np.sort(buckets[order[within_limit & (g_scores[order] >= _MIN_G_STATISTIC)]])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[change_mask(sorted_values)]


def _g_statistic(doc_freqs: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute each row's G-test statistic for independence of subword presence and class."""
    observed = np.stack([doc_freqs, class_sizes - doc_freqs])
    expected = (
        observed.sum(axis=2, keepdims=True) * class_sizes / max(class_sizes.sum(), 1)
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=(0, 2))
