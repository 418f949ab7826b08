"""Weak supervision for text quality: cheap labelling functions and a label model that estimates their accuracies.

The label model follows Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM
Algorithm" (1979). It needs no ground truth: accuracies are inferred from agreement between overlapping labellers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import chain, list_sums, offsets_to_parent_indices, run_offsets
from tillbook.llm.training import sigmoid
from tillbook.llm.words import Words

BAD, ABSTAIN, GOOD = -1, 0, 1

# Common function words of English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der die ein eine für ist mit nicht sich und von zu
    au dans de des du en est et la le les par pour que sur un une
    con del el es las lo los no para por se una y
"""

_LETTER = 1
_CAPITAL = 2
_DIGIT = 4
_PUNCTUATION = 8
_SYMBOL = 16


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return _LETTER
    if character.isalnum():
        return _DIGIT if character.isdigit() else _CAPITAL
    if character in ".,;:!?'\"()-":
        return _PUNCTUATION
    return 0 if character in " \t\n\v\f\r" else _SYMBOL


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)
_STOP_WORD_HASHES = pa.array(Words.spaced(pa.array([STOP_WORDS])).hashes())


class WordFeatures:
    """Per-word features for a batch of texts, used by the labellers and the scorer."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.spaced(texts)
        byte_classes = _BYTE_CLASSES.take(words.data)
        self.offsets = words.offsets
        self.counts = words.counts
        self.hashes = words.hashes()
        self.lengths = words.ends - words.starts
        self.kinds = np.bitwise_or.reduceat(byte_classes, words.starts)
        self.last_kind = byte_classes[words.ends - 1]
        self.kind_before_last = byte_classes[np.maximum(words.ends - 2, words.starts)]
        self.previous = self.before(self.hashes)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one, filling with zero at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.counts > 0]] = 0
        return shifted

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values over each text, returning zero for texts with no words."""
        return list_sums(values, self.offsets) / np.maximum(self.counts, 1)

    def frequencies(self, hashes: np.ndarray) -> np.ndarray:
        """Count the occurrences of each word's hash in its text. The output order within a text is unspecified."""
        keys = np.sort(
            offsets_to_parent_indices(self.offsets).astype(np.uint64) << np.uint64(44)
            | hashes >> np.uint64(20)
        )
        counts = np.diff(run_offsets(keys))
        return np.repeat(counts, counts)


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes when ``measure`` is at or beyond the ``good`` or ``bad`` threshold.

    It abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    name: str
    measure: Callable[[WordFeatures], np.ndarray]
    good: float
    bad: float
    min_words: int = 1

    def votes(self, traits: WordFeatures) -> np.ndarray:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for each text."""
        scaled_score = (self.measure(traits) - self.good) / (self.bad - self.good)
        return np.select(
            [traits.counts < self.min_words, scaled_score <= 0, scaled_score >= 1],
            [ABSTAIN, GOOD, BAD],
            ABSTAIN,
        )


def _is_all_caps(traits: WordFeatures) -> np.ndarray:
    return (traits.kinds & (_LETTER | _CAPITAL) == _CAPITAL) & (traits.lengths > 2)


def _is_plain_word(traits: WordFeatures) -> np.ndarray:
    has_letter_near_end = (traits.last_kind | traits.kind_before_last) & (
        _LETTER | _CAPITAL
    ) > 0
    return (
        (traits.kinds & (_DIGIT | _SYMBOL) == 0)
        & has_letter_near_end
        & ~_is_all_caps(traits)
    )


def _is_stop_word(traits: WordFeatures) -> np.ndarray:
    in_stop_list = pc.is_in(pa.array(traits.hashes), _STOP_WORD_HASHES).to_numpy(
        zero_copy_only=False
    )
    return in_stop_list & (traits.hashes != traits.previous)


def _prose_ratio(traits: WordFeatures) -> np.ndarray:
    is_plain = _is_plain_word(traits)
    return traits.mean(
        is_plain & ~traits.before(~is_plain) & (traits.hashes != traits.previous)
    )


def _simpson_index(traits: WordFeatures) -> np.ndarray:
    """Return the probability that two words sampled from a text without replacement are the same."""
    return traits.mean(traits.frequencies(traits.hashes) - 1) / np.maximum(
        traits.counts - 1, 1
    )


LABELLERS = (
    Labeller("symbols", lambda x: x.mean(x.kinds & _SYMBOL > 0), good=0.03, bad=0.2),
    Labeller("shouting", lambda x: x.mean(_is_all_caps(x)), good=0.05, bad=0.4),
    Labeller("ordinary_words", lambda x: x.mean(_is_plain_word(x)), good=0.9, bad=0.7),
    Labeller("running_prose", _prose_ratio, good=0.8, bad=0.55),
    Labeller(
        "stop_words",
        lambda x: x.mean(_is_stop_word(x)),
        good=0.12,
        bad=0.06,
        min_words=20,
    ),
    Labeller(
        "word_length",
        lambda x: np.abs(x.mean(x.lengths) - 6),
        good=2,
        bad=4,
        min_words=10,
    ),
    Labeller("dominant_word", _simpson_index, good=0.025, bad=0.06, min_words=20),
    Labeller(
        "new_phrases",
        lambda x: x.mean(1 / x.frequencies(chain(x.previous, x.hashes))),
        0.7,
        0.4,
        min_words=10,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model: class prior ``good_share`` and confusion matrices ``rates[labeller, vote + 1, is_good]``."""

    good_share: float
    rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_steps: int = 1000
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on the distinct rows of ``votes``, weighted by ``counts``.

        The posterior is initialised from a majority vote. Pseudocounts that assume mostly accurate labellers prevent
        label switching and regularise the model on a tiny or uniform corpus.
        """
        pseudocounts = np.array([[4.0, 0.25], [1.0, 1.0], [1.0, 4.0]])
        one_hot_votes = (votes[:, :, None] == np.array([BAD, ABSTAIN, GOOD])).astype(
            float
        )
        posterior = sigmoid(votes.sum(axis=1))
        for _ in range(max_steps):
            class_counts = np.column_stack([1 - posterior, posterior]) * counts[:, None]
            vote_counts = (
                np.einsum("plv,pc->lvc", one_hot_votes, class_counts) + pseudocounts
            )
            model = cls(
                (class_counts[:, 1].sum() + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=1, keepdims=True),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.allclose(prev_posterior, posterior, atol=1e-9):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.rates * [1 - self.good_share, self.good_share]
        return (joint[:, BAD + 1, 0] + joint[:, GOOD + 1, 1]) / joint[
            :, [BAD + 1, GOOD + 1]
        ].sum(axis=(1, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        log_likelihood_ratios = np.log(self.rates[:, :, 1] / self.rates[:, :, 0])[
            np.arange(len(self.rates)), votes + 1
        ]
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + log_likelihood_ratios.sum(axis=1)
        )


def apply_labellers(labellers: Sequence[Labeller], traits: WordFeatures) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labeller."""
    return np.column_stack([labeller.votes(traits) for labeller in labellers])
