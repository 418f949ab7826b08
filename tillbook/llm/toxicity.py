"""A bag-of-subwords toxicity classifier.

Each text is represented by the mean embedding of its words and their character n-grams, then classified by a linear
softmax layer. The embeddings and the layer are trained jointly. An unseen misspelling still shares n-grams with the
original word. See Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, sha2, unhex

from tillbook.llm.arrays import (
    chain,
    deduplicate_lists,
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    release_memory,
    hash_spans,
    make_text_udf,
    text_slices,
)
from tillbook.llm.documents import find_exact_duplicates, select_texts
from tillbook.llm.training import SampleLimit, SparseRows, sigmoid, minimise_with_adam
from tillbook.llm.words import Words, compute_minhashes

THRESHOLD = 0.3

_NGRAM_SIZES = range(3, 7)
_BUCKET_BITS = 22

# A two-class softmax equals the sigmoid of the logit difference, which these weights compute.
_LOGIT_DIFF_WEIGHTS = np.array([-1.0, 1.0])

# Smooth each text's mean embedding with this many zero vectors, so that a single word cannot dominate it.
_NEUTRAL_SUBWORDS = 2000

# Subwords are computed once per distinct word in a batch, so large batches are more efficient.
_SCORE_BATCH_BYTES = 2**20

# Shingle width and MinHash signature length for detecting near-duplicates (Jaccard similarity of about 0.5 or more).
_NEAR_DUPLICATE_SHINGLE_WORDS = 3
_NEAR_DUPLICATE_MINHASHES = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits, model size and training hyperparameters.

    Subwords are ranked by a G-test of their presence against the label, with each near-duplicate cluster weighted as
    one text. Every subword that reaches ``min_evidence`` or ranks in the top ``min_subwords`` gets its own embedding.
    The rest map to the zero vector, which keeps the model from memorising the training texts.
    """

    sample: SampleLimit = SampleLimit()
    min_evidence: float = 15.0
    min_subwords: int = 1000
    n_dimensions: int = 8
    n_steps: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """The hashed ``subwords``, one row of ``embeddings`` for each, and a softmax layer over clean and toxic."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null texts and texts with no words use only the biases."""
        return make_text_udf(self._scores, "double", _SCORE_BATCH_BYTES)(text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _Bags.of(texts).shares(self.subwords)
        mean_embeddings = np.column_stack(
            [features.times(dimension) for dimension in self.embeddings.T]
        )
        logits = (mean_embeddings[:, :, None] * self.weights).sum(axis=1) + self.biases
        return pa.array(sigmoid(logits @ _LOGIT_DIFF_WEIGHTS))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a sample, capped by ``config.sample``, of the documents with a ``toxic`` value of 0 or 1 in ``labels``.

    Null ids and labels are ignored, and a document with conflicting labels is toxic. Exact duplicates count as one
    example, which is toxic if at least half of them are. With no examples, the model classifies every text as clean.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    sample = config.sample.draw(docs, _deduplicate_labels_by_text(docs, doc_labels))
    model = _train(sample["text"], sample["toxic"].to_numpy() > 0, config)
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``score`` from 0 to 1, and ``is_toxic`` (``score >= threshold``).

    The score depends only on the text, so duplicate texts and rows score the same. Null ids are passed through, null
    texts are treated as empty, and other columns are ignored. Empty input produces empty output.
    """
    scored = select_texts(docs).select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("is_toxic", col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` would flag as toxic, keeping all columns."""
    return docs.filter(model.score("text") < threshold)


def _deduplicate_labels_by_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge the ``labels`` of identical texts under their smallest id, so duplicates cannot dominate the sample."""
    digests = select_texts(docs).select(
        "doc_id", unhex(sha2("text", 256)).alias("digest")
    )
    duplicates = find_exact_duplicates(digests.join(labels.select("doc_id"), "doc_id"))
    by_text = labels.join(duplicates, "doc_id", "left").groupBy(
        coalesce("original_id", "doc_id").alias("doc_id")
    )
    return by_text.agg(
        (2 * count_if(col("toxic") > 0) >= count("*")).cast("int").alias("toxic")
    )


@dataclass(frozen=True)
class _Bags:
    """Bags of subwords as a two-level mapping: each text to its ``words``, each distinct word to its ``buckets``."""

    words: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        words = Words.plain(texts)
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        positions = np.empty(len(hashes), np.int64)
        positions[word_ids] = np.arange(len(word_ids))
        subwords, word_offsets = _hash_subwords(
            words.data, words.starts[positions], words.ends[positions], hashes
        )
        return cls(
            word_ids,
            words.offsets,
            (subwords >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32),
            word_offsets,
        )

    def distinct_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hash buckets of each text, and their offsets."""
        deduplicated = _Bags(
            *deduplicate_lists(self.words, self.text_offsets),
            self.buckets,
            self.word_offsets
        )
        return deduplicate_lists(
            *deduplicated._per_text(self.buckets, self.word_offsets)
        )

    def shares(self, vocabulary: np.ndarray) -> SparseRows:
        """Return the smoothed frequency, per thousand subwords, of each ``vocabulary`` bucket in each text."""
        vocab_ids = np.zeros(2**_BUCKET_BITS, np.int32)
        vocab_ids[vocabulary] = np.arange(1, len(vocabulary) + 1)
        matches = np.flatnonzero(vocab_ids.take(self.buckets))
        columns, offsets = self._per_text(
            vocab_ids[self.buckets[matches]] - 1,
            matches.searchsorted(self.word_offsets),
        )
        n_subwords = (
            list_sums(np.diff(self.word_offsets).take(self.words), self.text_offsets)
            + _NEUTRAL_SUBWORDS
        )
        return SparseRows.counted(
            offsets_to_parent_indices(offsets), columns, n_subwords / 1000
        )

    def _per_text(
        self, values: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff(word_offsets).take(self.words)
        return (
            values[concat_ranges(word_offsets.take(self.words), counts)],
            lengths_to_offsets(counts)[self.text_offsets],
        )


def _hash_subwords(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the hashes of each word and the character n-grams of its space-padded form, with per-word offsets."""
    byte_offsets = lengths_to_offsets(ends - starts + 2)
    padded = np.full(byte_offsets[-1], ord(" "), np.uint8)
    padded[concat_ranges(byte_offsets[:-1] + 1, ends - starts)] = data[
        concat_ranges(starts, ends - starts)
    ]
    boundaries = np.append(np.flatnonzero(padded & 0xC0 != 0x80), len(padded))
    char_hashes = hash_spans(padded, boundaries[:-1], boundaries[1:])
    char_offsets = boundaries.searchsorted(byte_offsets)

    counts = {
        size: np.maximum(np.diff(char_offsets) - size + 1, 0) for size in _NGRAM_SIZES
    }
    offsets = lengths_to_offsets(sum(counts.values()) + 1)
    subwords = np.empty(offsets[-1], np.uint64)
    subwords[offsets[:-1]] = hashes
    ngrams = char_hashes
    write_offsets = offsets[:-1] + 1
    for size in range(2, max(_NGRAM_SIZES) + 1):
        ngrams = chain(ngrams[:-1], char_hashes[size - 1 :])
        if size in counts:
            subwords[concat_ranges(write_offsets, counts[size])] = ngrams[
                concat_ranges(char_offsets[:-1], counts[size])
            ]
            write_offsets = write_offsets + counts[size]
    return subwords, offsets


def _compute_sample_weights(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Weight each text by the inverse size of its cluster of near-duplicates with the same label.

    Near-duplicates are not independent observations: counting them separately makes all their words look predictive.
    """
    shingles = (
        Words.plain(texts[rows]).shingles(_NEAR_DUPLICATE_SHINGLE_WORDS)
        for rows in text_slices(texts)
    )
    signatures = np.hstack(
        [compute_minhashes(*batch, _NEAR_DUPLICATE_MINHASHES) for batch in shingles]
    )
    cluster_ids = np.arange(len(texts))
    for hashes in signatures:
        _, first_rows, groups = np.unique(
            hashes.astype(np.int64) << 1 | is_toxic,
            return_index=True,
            return_inverse=True,
        )
        candidates = first_rows[groups]
        is_near_duplicate = (signatures == signatures[:, candidates]).mean(
            axis=0
        ) >= 0.5
        np.minimum(cluster_ids, candidates, out=cluster_ids, where=is_near_duplicate)
    while (cluster_ids != cluster_ids[cluster_ids]).any():
        cluster_ids = cluster_ids[cluster_ids]
    return 1 / np.bincount(cluster_ids)[cluster_ids]


def _select_subword_features(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the hash buckets whose presence is most strongly associated with the label, using a G-test."""
    weights = _compute_sample_weights(texts, is_toxic)
    class_doc_freq = np.zeros((2, 2**_BUCKET_BITS))
    doc_freq = np.zeros(2**_BUCKET_BITS, np.int32)
    for rows in text_slices(texts):
        buckets, offsets = _Bags.of(texts[rows]).distinct_per_text()
        text_indices = rows.start + offsets_to_parent_indices(offsets)
        np.add.at(
            class_doc_freq.ravel(),
            (is_toxic[text_indices] << _BUCKET_BITS) + buckets,
            weights[text_indices],
        )
        np.add.at(doc_freq, buckets, np.int32(1))
    candidates = np.flatnonzero(doc_freq > 1)
    class_totals = np.bincount(is_toxic, weights, minlength=2)[:, None]
    g_scores = np.zeros(len(candidates))
    for observed in (
        class_doc_freq[:, candidates],
        np.maximum(class_totals - class_doc_freq[:, candidates], 0),
    ):
        expected = observed.sum(axis=0) * class_totals / max(class_totals.sum(), 1)
        g_scores += 2 * np.sum(
            observed * np.log((observed + 1e-9) / (expected + 1e-9)), axis=0
        )
    ranking = np.argsort(-g_scores, kind="stable")
    return candidates[
        ranking[: max(np.sum(g_scores >= config.min_evidence), config.min_subwords)]
    ]


def _train(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Train the embeddings and the softmax layer jointly by gradient descent on the cross-entropy loss."""
    subwords = _select_subword_features(texts, is_toxic, config)
    batches = [
        (_Bags.of(texts[rows]).shares(subwords), is_toxic[rows])
        for rows in text_slices(texts)
    ]

    def compute_gradients(
        embeddings: np.ndarray, weights: np.ndarray, biases: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Mean pooling and the linear layer commute, and applying the layer first leaves only one dimension to average.
        log_odds = embeddings @ weights @ _LOGIT_DIFF_WEIGHTS
        bias = biases @ _LOGIT_DIFF_WEIGHTS
        subword_errors = np.zeros(len(subwords))
        total_error = 0.0
        # Accumulate the full gradient over batches to avoid temporary arrays the size of the whole feature matrix.
        for features, labels in batches:
            errors = sigmoid(features.times(log_odds) + bias) - labels
            subword_errors += features.transposed_times(errors, len(subwords))
            total_error += errors.sum()
        logit_gradients = np.outer(subword_errors, _LOGIT_DIFF_WEIGHTS)
        return (
            logit_gradients @ weights.T + config.weight_decay * embeddings,
            embeddings.T @ logit_gradients + config.weight_decay * weights,
            total_error * _LOGIT_DIFF_WEIGHTS,
        )

    rng = np.random.default_rng(0)
    parameters = (
        rng.normal(0, 0.01, (len(subwords), config.n_dimensions)),
        rng.normal(0, 0.1, (config.n_dimensions, 2)),
        np.log(np.bincount(is_toxic, minlength=2) + [1, 0.01]),
    )
    minimise_with_adam(
        compute_gradients, parameters, config.n_steps, config.learning_rate
    )
    return ToxicityModel(subwords, *parameters)
