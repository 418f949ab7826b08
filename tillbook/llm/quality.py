"""A weakly supervised document quality classifier.

Heuristic labellers vote on every document, and the label model converts their votes into soft labels. These train a
linear scorer on hashed word and word-shape features, which also generalises to texts on which the labellers abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillbook.llm.arrays import (
    to_list_array,
    chain,
    mix64,
    offsets_to_parent_indices,
    make_text_udf,
    text_slices,
)
from tillbook.llm.documents import select_texts
from tillbook.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    WordFeatures,
    apply_labellers,
)
from tillbook.llm.training import SampleLimit, SparseRows, sigmoid, minimise_with_adam

QUALITY_THRESHOLD = 0.5

# The label model is fitted on one row per distinct vote pattern, so at most 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 12

_BUCKET_BITS = 18
_N_STEPS = 60
_LEARNING_RATE = 1.0
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear scorer trained on its posteriors, with one weight per hash bucket."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""
        return make_text_udf(self._scores, "double")(text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = WordFeatures(texts)
        word_scores = self.weights.take(_hash_features(features)).sum(axis=0)
        return pa.array(
            sigmoid(features.mean(word_scores) + self.bias) * (features.counts > 0)
        )


def fit_quality(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Fit the label model on votes for all documents, then train the scorer on its soft labels for a ``sample``."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give between 1 and {MAX_LABELLERS} labellers")
    votes_udf = make_text_udf(
        partial(_build_vote_array, labellers=labellers), "array<tinyint>"
    )
    vote_patterns = sorted(
        select_texts(docs)
        .select(votes_udf("text").alias("votes"))
        .groupBy("votes")
        .count()
        .collect()
    )
    label_model = LabelModel.fit(
        np.array([row["votes"] for row in vote_patterns], int).reshape(
            -1, len(labellers)
        ),
        np.array([row["count"] for row in vote_patterns], float),
    )

    texts = sample.draw(docs)["text"]
    labels, feature_batches = [], []
    for batch_slice in text_slices(texts):
        features = WordFeatures(texts[batch_slice])
        labels.append(label_model.posterior(apply_labellers(labellers, features)))
        feature_batches.append(
            SparseRows.counted(
                offsets_to_parent_indices(features.offsets),
                _hash_features(features),
                np.maximum(features.counts, 1),
            )
        )
    return QualityModel(
        label_model,
        *_fit_scorer(SparseRows.stacked(feature_batches), np.concatenate(labels)),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``score`` from 0 to 1, and ``keep`` flag (``score >= threshold``).

    Text that is null or has no words scores 0. The score depends only on the text, so identical texts and duplicate
    rows score the same. Null ids are passed through, other columns are ignored, and empty input gives empty output.
    """
    scored_df = select_texts(docs).select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("keep", col("score") >= threshold)


def _build_vote_array(texts: pa.Array, labellers: Sequence[Labeller]) -> pa.Array:
    votes = apply_labellers(labellers, WordFeatures(texts)).astype(np.int8)
    return to_list_array(votes.ravel(), len(labellers) * np.arange(len(texts) + 1))


def _hash_features(features: WordFeatures) -> np.ndarray:
    """Return three hash buckets per word: for the word, its shape, and the bigram of previous and current shape."""
    shapes = np.minimum(features.lengths // 3, 7) << 1 | (
        features.hashes == features.previous
    )
    for kind in (features.kinds, features.kind_before_last, features.last_kind):
        shapes = shapes << 8 | kind
    shapes = mix64(shapes)
    hashes = np.stack(
        [features.hashes, shapes, chain(mix64(features.before(shapes)), shapes)]
    )
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _fit_scorer(features: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its weights and bias."""

    def compute_gradients(
        weights: np.ndarray, bias: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        errors = sigmoid(features.times(weights) + bias) - labels
        return features.transposed_times(
            errors, len(weights)
        ) + _WEIGHT_DECAY * weights, errors.sum(keepdims=True)

    weights = np.zeros(2**_BUCKET_BITS)
    bias = np.zeros(1)
    minimise_with_adam(compute_gradients, (weights, bias), _N_STEPS, _LEARNING_RATE)
    return weights.astype(np.float32), float(bias[0])
