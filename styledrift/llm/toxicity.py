"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no labelled clean examples.

Moderation labels toxic texts but never confirms that the rest are clean. Unlabelled text is a mixture with a known
toxic fraction, the class prior, so the loss on clean texts can be estimated as the loss on the mixture minus the
prior times the loss on toxic texts. A flexible model can overfit and drive this estimate below zero; the non-negative
risk estimator of Kiryo et al. (2017) clamps it at zero.

The model is linear in *term* features. Terms are lower-case words and their byte prefixes, which approximate stems.
Each term has one feature for presence and one for repetition density.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, ln, xxhash64

from styledrift.llm.arrays import (
    Words,
    split_batches,
    dictionary_encode,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from styledrift.llm.boosting import sigmoid
from styledrift.llm.documents import select_id_and_text, text_or_empty
from styledrift.llm.scratch import scratch_tables
from styledrift.operators.joins import broadcast_if_small

_STEM_BYTES = range(4, 9)
_FEATURES_PER_TERM = 2
# The density feature saturates when a term repeats once per this many words.
_DENSE_WORDS = 25

# Vocabulary thresholds: a term's document frequency in toxic texts, and the log-likelihood ratio of its excess there.
_MIN_TOXIC_TEXTS, _MIN_EVIDENCE = 3, 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and optimiser hyperparameters."""

    max_toxic: int = 5_000
    max_unlabelled: int = 20_000
    max_terms: int = 2_000
    steps: int = 200
    rate: float = 0.15
    # L2 penalty on half the squared weight, in units of misclassified toxic examples.
    weight_decay: float = 0.1


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


def _extract_terms(words: Words) -> tuple[np.ndarray, pa.Array]:
    """Return the text index and hash of every term occurrence. A stem's packed bytes serve as its hash."""
    lengths = words.ends - words.starts
    text_ids = offsets_to_segment_ids(words.offsets)
    stems = [
        words.packed(words.starts[lengths > n_bytes], n_bytes)
        for n_bytes in _STEM_BYTES
    ]
    stem_text_ids = [text_ids[lengths > n_bytes] for n_bytes in _STEM_BYTES]
    return np.concatenate([text_ids, *stem_text_ids]), pa.array(
        np.concatenate([words.hashes(), *stems]).view(np.int64)
    )


def _count_terms(
    text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text, term) pairs and their occurrence counts."""
    pairs, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> SparseFeatures:
    words = Words.normalised(texts)
    rows, hashes = _extract_terms(words)
    term_ids = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    rows, term_ids, counts = _count_terms(rows[term_ids >= 0], term_ids[term_ids >= 0])
    density = (
        _DENSE_WORDS
        * (counts - 1)
        / np.maximum(np.diff(words.offsets)[rows], 4 * _DENSE_WORDS)
    )
    values = np.column_stack([np.ones(len(rows)), 4 * np.sqrt(density.clip(max=1))])
    columns = _FEATURES_PER_TERM * term_ids[:, None] + np.arange(_FEATURES_PER_TERM)
    return SparseFeatures(
        rows.repeat(_FEATURES_PER_TERM), columns.ravel(), values.ravel(), len(texts)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: term hashes, their feature weights, and a bias (the log odds when no term matches)."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score from 0 to 1 for each non-null text."""
        return sigmoid(
            self.bias + _extract_features(texts, self.vocabulary).times(self.weights)
        )


def _log_odds(probability: float) -> float:
    return math.log((probability + 1e-18) / (1 - probability + 1e-18))


def minimise_non_negative_risk(
    examples: SparseFeatures,
    is_toxic: np.ndarray,
    n_features: int,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise ``prior * R_p+ + max(0, R_u- - prior * R_p-)`` using Adam.

    Each ``R`` is the mean sigmoid loss of the toxic (p) or unlabelled (u) texts against the toxic (+) or clean (-)
    label. While the estimate inside ``max`` is negative, the step performs gradient ascent on it instead. Weights are
    clipped at 0, so benign words never offset toxic ones.
    """
    # Inflate the prior: an underestimate makes the model miss toxic texts, whereas a slight overestimate is harmless.
    prior = min(prior * (1 + 1 / math.sqrt(is_toxic.sum())), (1 + prior) / 2)
    toxic_coefs = prior * is_toxic / is_toxic.sum()
    unlabelled_coefs = ~is_toxic / (~is_toxic).sum()
    clean_coefs = unlabelled_coefs - toxic_coefs
    decay = config.weight_decay * toxic_coefs.max()
    parameters = np.append(np.zeros(n_features), _log_odds(prior))
    weights = parameters[:-1]
    momentum = 0.0
    variance = 0.0
    for step in range(1, config.steps + 1):
        scores = sigmoid(parameters[-1] + examples.times(weights))
        loss_coefs = (
            clean_coefs - toxic_coefs if clean_coefs @ scores >= 0 else -clean_coefs
        )
        logit_grads = loss_coefs * scores * (1 - scores)
        weight_grads = np.bincount(
            examples.columns, examples.values * logit_grads[examples.rows], n_features
        )
        gradient = np.append(weight_grads + decay * weights, logit_grads.sum())
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        parameters -= (
            config.rate
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.999**step)) + 1e-12)
        )
        weights.clip(min=0, out=weights)
    return weights, float(parameters[-1])


def _sample_texts(docs: DataFrame, n_texts: int, is_toxic: bool) -> DataFrame:
    """Return ``(text, is_toxic)`` for up to ``n_texts`` distinct texts, sampled by smallest hash."""
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    sampled_hashes = broadcast_if_small(
        texts.select("draw").distinct().orderBy("draw").limit(n_texts)
    )
    return (
        texts.join(sampled_hashes, "draw", "semi")
        .select("text", lit(is_toxic).alias("is_toxic"))
        .distinct()
    )


def _select_vocabulary(
    sample: DataFrame, class_counts: dict[bool, int], prior: float, max_terms: int
) -> np.ndarray:
    """Return the hashes of the terms most significantly overrepresented in toxic versus unlabelled texts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text_ids, hashes = _extract_terms(Words.normalised(batch["text"]))
            unique_hashes, codes = dictionary_encode(hashes)
            text_ids, term_ids, _ = _count_terms(text_ids, codes)
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[text_ids]
            counts = (
                np.bincount(term_ids[mask], minlength=len(unique_hashes))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [unique_hashes, *counts], ["term", "toxic", "unlabelled"]
            )

    partial_counts = sample.mapInArrow(
        count_doc_frequencies, "term bigint, toxic bigint, unlabelled bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "unlabelled"))
    )
    observed = col("toxic")
    expected = (col("unlabelled") + 1) * class_counts[True] / class_counts[False]
    llr = observed * ln(observed / expected) - observed + expected
    # A term that occurs only in toxic texts has an observed-to-expected ratio of 1 / prior.
    is_predictive = (
        (observed >= _MIN_TOXIC_TEXTS)
        & (observed / expected > prior**-0.5)
        & (llr >= _MIN_EVIDENCE)
    )
    top_terms = totals.filter(is_predictive).orderBy(desc(llr), "term").take(max_terms)
    return np.array([row.term for row in top_terms], np.int64)


def _build_training_examples(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseFeatures, np.ndarray]:
    """Collect the sample's features and ``is_toxic`` labels, in an order that is independent of partitioning."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = _extract_features(batch["text"], vocabulary)
            cells = pa.StructArray.from_arrays(
                [features.columns, features.values], ["column", "value"]
            )
            cells_per_text = to_list_array(
                cells,
                lengths_to_offsets(np.bincount(features.rows, minlength=len(batch))),
            )
            yield batch.drop_columns("text").append_column("cells", cells_per_text)

    schema = "is_toxic boolean, order bigint, cells array<struct<column: bigint, value: double>>"
    featurised = sample.withColumn("order", xxhash64("text", "is_toxic")).mapInArrow(
        featurise, schema
    )
    table = featurised.toArrow().sort_by("order")
    cells = table["cells"].combine_chunks()
    coo_arrays = (
        array.to_numpy()
        for array in (cells.value_parent_indices(), *cells.flatten().flatten())
    )
    return SparseFeatures(*coo_arrays, len(table)), table["is_toxic"].to_numpy()


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of confirmed toxic rows and of unlabelled rows, of which a ``prior`` fraction is toxic.

    Each input is deduplicated on the full text and sampled down to a bounded size. If either input is empty, or the
    prior is 0 or 1, the model scores every text as the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"prior must lie between 0 and 1, not {prior}")
    samples = _sample_texts(toxic, config.max_toxic, True), _sample_texts(
        unlabelled, config.max_unlabelled, False
    )
    with scratch_tables(toxic.sparkSession, "toxicity") as materialise:
        sample = materialise(DataFrame.union(*samples))
        class_counts = dict(sample.groupBy("is_toxic").count().collect())
        if len(class_counts) < 2 or prior in (0, 1):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), _log_odds(prior))
        vocabulary = _select_vocabulary(sample, class_counts, prior, config.max_terms)
        examples, is_toxic = _build_training_examples(sample, vocabulary)
    n_features = _FEATURES_PER_TERM * len(vocabulary)
    return ToxicityModel(
        vocabulary,
        *minimise_non_negative_risk(examples, is_toxic, n_features, prior, config),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, based only on its full text; higher means more likely toxic.

    Null and empty texts get the model's minimum score, and identical texts get identical scores. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )
