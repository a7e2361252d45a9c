"""A sentence-level support vector machine trained on document-level labels.

The kernel of two sentences is the sum of the subsequence kernel over all pairs of their words. It is approximated
with landmark words (the Nyström method), so a sentence's margin is a sum of per-word scores. Every sentence of
a clean text is labeled clean, and the top-scoring sentences of a toxic text are labeled toxic. Training alternates
between selecting those and fitting the model (Andrews et al., "Support Vector Machines for Multiple-Instance
Learning"). Platt scaling converts the margins of a text's top-scoring sentences into a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.batches import (
    ALPHANUMERIC,
    from_byte_buffer,
    build_byte_mask,
    chunk_slices,
    to_byte_buffer,
    normalize_texts,
    dictionary_encode,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
)
from clickmill.llm.pieces import PieceCache
from clickmill.llm.string_kernel import SubsequenceKernel

_SENTENCE_TERMINATORS = build_byte_mask(".!?")
# Longer words are split into overlapping windows, because the number of subsequences is cubic in word length.
_STRETCH_BYTES, _STRETCH_STEP = 18, 9
# Each inflected form of an insult is rare, so words are also scored by their prefix.
_STEM_BYTES = 4
# Cap the sentence length so that many weak word similarities don't add up in unpunctuated text.
_SENTENCE_WORDS = 16
_TOP_K = 4
_TRAINING_ROUNDS = 5
_NEWTON_STEPS = 40


class Sentences(NamedTuple):
    """The distinct words of each sentence in a batch, with word offsets per sentence and sentence offsets per text."""

    words: pa.Array
    first_words: np.ndarray
    first_sentences: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts into lowercase sentences, stripping punctuation from words and joining s p a c e d letters."""
        texts = normalize_texts(texts)
        tokens = split_words(texts)
        data, offsets = to_byte_buffer(tokens.values)
        is_boundary = np.append(np.diff(tokens.owners, prepend=-1) > 0, True)
        is_text_start = is_boundary[:-1].copy()
        is_boundary[1:] |= _SENTENCE_TERMINATORS.take(data[offsets[1:] - 1])
        is_boundary[
            np.searchsorted(
                tokens.starts, np.flatnonzero(to_byte_buffer(texts)[0] == ord("\n"))
            )
        ] = True

        is_alnum = ALPHANUMERIC.take(data)
        data = data[is_alnum]
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_alnum), offsets)
        is_single_char = (
            pc.utf8_length(from_byte_buffer(data, offsets).view(pa.string())).to_numpy()
            <= 1
        )
        first_tokens = np.flatnonzero(
            ~(is_single_char & np.roll(is_single_char, 1)) | is_text_start
        )
        starts = offsets[first_tokens]
        lengths = np.diff(offsets[first_tokens], append=offsets[-1])

        window_counts = np.where(
            lengths > _STRETCH_BYTES,
            -((_STRETCH_BYTES - lengths) // _STRETCH_STEP) + 1,
            lengths > 0,
        )
        word_indices = np.repeat(np.arange(len(first_tokens)), window_counts)
        window_offsets = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * _STRETCH_STEP
        )
        starts = starts[word_indices] + window_offsets
        lengths = np.minimum(lengths[word_indices] - window_offsets, _STRETCH_BYTES)
        words = from_byte_buffer(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        sentence_lengths = np.bincount(
            np.cumsum(is_boundary)[first_tokens[word_indices]]
        )
        is_sentence_start = (
            concat_ranges(np.zeros_like(sentence_lengths), sentence_lengths)
            % _SENTENCE_WORDS
            == 0
        )
        is_first_seen = np.zeros(len(words), bool)
        is_first_seen[
            np.unique(
                np.cumsum(is_sentence_start) << 32 | dictionary_encode(words)[1],
                return_index=True,
            )[1]
        ] = True
        sentence_offsets = np.searchsorted(
            tokens.owners[first_tokens[word_indices[is_sentence_start]]],
            np.arange(len(texts) + 1),
        )
        return cls(
            words.filter(is_first_seen),
            np.flatnonzero(np.append(is_sentence_start[is_first_seen], True)),
            sentence_offsets,
        )

    @classmethod
    def joined(cls, batches: list[Sentences]) -> Sentences:
        word_offsets = lengths_to_offsets(
            np.concatenate([np.diff(batch.first_words) for batch in batches])
        )
        sentence_offsets = lengths_to_offsets(
            np.concatenate([np.diff(batch.first_sentences) for batch in batches])
        )
        return cls(
            pa.concat_arrays([batch.words for batch in batches]),
            word_offsets,
            sentence_offsets,
        )

    def sums(self, word_scores: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_scores, self.first_words[:-1], dtype=np.float64)

    def worst(self, sentence_scores: np.ndarray) -> np.ndarray:
        """Return one row per text with the indices of its top-scoring sentences, padded with -1."""
        ranked = np.append(
            np.lexsort(
                (-sentence_scores, offsets_to_segment_ids(self.first_sentences))
            ),
            -1,
        )
        positions = self.first_sentences[:-1, None] + np.arange(_TOP_K)
        return ranked[
            np.where(positions < self.first_sentences[1:, None], positions, -1)
        ]

    def evidence(self, sentence_scores: np.ndarray) -> np.ndarray:
        """Return calibration features per text: top score, sum of the other top scores, log sentence count and bias."""
        counts = np.diff(self.first_sentences)
        top_scores = np.append(np.maximum(sentence_scores, 0), 0)[
            self.worst(sentence_scores)
        ]
        return np.column_stack(
            [
                top_scores[:, 0],
                top_scores[:, 1:].sum(axis=1),
                np.log1p(counts),
                np.ones(len(counts)),
            ]
        )


@dataclass(frozen=True)
class SentenceSvm:
    """A fitted model with landmark `weights` and Platt scaling coefficients (`curve`)."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    curve: np.ndarray

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps texts to probabilities, caching word scores between calls."""
        word_score_cache = PieceCache(self._word_values, pa.float32(), at_once=1 << 16)

        def score(texts: pa.Array) -> pa.Array:
            sentences = Sentences.of(texts)
            sentence_scores = sentences.sums(
                word_score_cache(sentences.words).to_numpy()
            )
            return pa.array(_logistic(sentences.evidence(sentence_scores) @ self.curve))

        return score

    def _word_values(self, words: pa.Array) -> pa.Array:
        scores = np.zeros(len(words), np.float32)
        for indices, block in self.kernel.blocks(words):
            scores[indices] = block @ self.weights
        return pa.array(scores)


@dataclass(frozen=True)
class SvmTraining:
    """Hyperparameters: the number of `landmarks`, the kernel's `decay` and `power`, and the margin violation `cost`."""

    landmarks: int = 256
    decay: float = 0.6
    power: int = 3
    cost: float = 1.0

    def fit(
        self, texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
    ) -> SentenceSvm:
        """Fit a model on texts with frequency weights. If either class has no words, it predicts a constant score."""
        batches = [
            Sentences.of(texts[chunk])
            for chunk in chunk_slices(max(len(texts), 1), 256)
        ]
        sentences = Sentences.joined(batches)
        sentence_text_ids = offsets_to_segment_ids(sentences.first_sentences)
        if len(np.unique(is_toxic[sentence_text_ids])) < 2:
            prior = np.clip(
                sample_weights[is_toxic].sum() / max(sample_weights.sum(), 1),
                1e-6,
                1 - 1e-6,
            )
            coefs = np.array([0, 0, 0, np.log(prior / (1 - prior))])
            return SentenceSvm(self._kernel(sentences.words[:0]), np.zeros(0), coefs)
        vocabulary, word_ids = dictionary_encode(sentences.words)
        _, stem_ids = dictionary_encode(pc.binary_slice(vocabulary, 0, _STEM_BYTES))
        text_ids = sentence_text_ids[offsets_to_segment_ids(sentences.first_words)]
        word_scores = (
            _toxicity_log_ratios(word_ids, text_ids, is_toxic)
            + _toxicity_log_ratios(stem_ids[word_ids], text_ids, is_toxic)[stem_ids]
        )
        kernel = self._kernel(
            vocabulary.take(self._choose_landmarks(vocabulary, word_ids, word_scores))
        )
        word_features = kernel.matrix(vocabulary, np.float16)
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel.matrix(kernel.landmarks, np.float64)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

        def get_word_ids(sentence_id: int) -> np.ndarray:
            return word_ids[
                sentences.first_words[sentence_id] : sentences.first_words[
                    sentence_id + 1
                ]
            ]

        sentence_scores, negatives = np.maximum.reduceat(
            word_scores[word_ids], sentences.first_words[:-1]
        ), np.zeros(0, np.int64)
        for _ in range(_TRAINING_ROUNDS):
            positives, hard_negatives = _label_sentences(
                sentences.worst(sentence_scores), sentence_scores, is_toxic
            )
            negatives = np.union1d(negatives, hard_negatives)
            features = np.array(
                [
                    word_features[ids].sum(axis=0, dtype=np.float32)
                    for ids in map(get_word_ids, (*positives, *negatives))
                ]
            )
            # Data augmentation: a toxic sentence stays toxic when a character is inserted into its top-scoring word.
            top_word_ids = np.array(
                [ids[word_scores[ids].argmax()] for ids in map(get_word_ids, positives)]
            )
            augmented = (
                features[: len(positives)]
                - word_features[top_word_ids]
                + kernel.matrix(_obfuscate_words(vocabulary.take(top_word_ids)))
            )
            features = np.concatenate([augmented, features]) @ whitening
            labels = np.repeat([1.0, -1.0], [2 * len(positives), len(negatives)])
            landmark_weights = (
                whitening @ _fit_linear_svm(features, labels, self.cost)
            ).astype(np.float32)
            blocks = (
                word_features[chunk].astype(np.float32)
                for chunk in chunk_slices(len(word_features), 1 << 12)
            )
            word_scores = np.concatenate([block @ landmark_weights for block in blocks])
            sentence_scores = sentences.sums(word_scores[word_ids])
        return SentenceSvm(
            kernel,
            landmark_weights,
            _fit_platt_scaling(
                sentences.evidence(sentence_scores), is_toxic, sample_weights
            ),
        )

    def _kernel(self, landmarks: pa.Array) -> SubsequenceKernel:
        return SubsequenceKernel(landmarks, self.decay, self.power)

    def _choose_landmarks(
        self, vocabulary: pa.Array, word_ids: np.ndarray, word_scores: np.ndarray
    ) -> np.ndarray:
        """Select the words with the highest toxicity scores, then the frequent words most easily confused with them."""
        top_word_ids = np.argsort(-word_scores, kind="stable")[
            : max(self.landmarks * 5 // 8, 1)
        ]
        similarity = np.zeros(len(vocabulary))
        for indices, block in self._kernel(vocabulary.take(top_word_ids)).blocks(
            vocabulary
        ):
            similarity[indices] = block.max(axis=1)
        confusability = similarity**2 * np.sqrt(np.bincount(word_ids))
        confusability[top_word_ids] = -1
        return np.union1d(
            top_word_ids,
            np.argsort(-confusability, kind="stable")[
                : self.landmarks - len(top_word_ids)
            ],
        )


def _toxicity_log_ratios(
    word_ids: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each distinct word's smoothed log ratio of relative document frequency in toxic versus clean texts."""
    pairs = np.sort(text_ids << 32 | word_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    toxic_counts = np.bincount(pairs & 0xFFFFFFFF, is_toxic[pairs >> 32])
    total_counts = np.bincount(pairs & 0xFFFFFFFF)
    toxic_fraction = toxic_counts.sum() / total_counts.sum()
    return np.log(
        (toxic_counts / toxic_fraction + 8)
        / ((total_counts - toxic_counts) / (1 - toxic_fraction) + 8)
    )


def _label_sentences(
    top_sentences: np.ndarray, sentence_scores: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the positive (toxic) and negative (clean) training sentences.

    Each text contributes its top sentence. Other top-k sentences of toxic texts are included if they score above the
    95th percentile of the negatives.
    """
    candidates = top_sentences[is_toxic]
    negatives = np.setdiff1d(top_sentences[~is_toxic, 0], -1)
    confident_positives = candidates[
        sentence_scores[candidates] > np.quantile(sentence_scores[negatives], 0.95)
    ]
    return np.setdiff1d(np.append(candidates[:, 0], confident_positives), -1), negatives


def _obfuscate_words(words: pa.Array) -> pa.Array:
    """Insert 0xFF, which never occurs in UTF-8, into each word at a position that varies from word to word."""
    data, offsets = to_byte_buffer(words)
    positions = offsets[:-1] + 1 + np.arange(len(words)) % np.diff(offsets)
    return from_byte_buffer(
        np.insert(data, positions, 0xFF), offsets + np.arange(len(offsets))
    )


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Minimize the squared hinge loss by Newton's method, and return the weights without the bias."""
    features = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag(np.append(np.full(features.shape[1] - 1, 0.5 / cost), 1e-6))
    support_mask = np.ones(len(features), bool)
    for _ in range(_NEWTON_STEPS):
        support_vectors = features[support_mask]
        weights = np.linalg.solve(
            support_vectors.T @ support_vectors + penalty,
            support_vectors.T @ labels[support_mask],
        )
        support_mask, previous_mask = labels * (features @ weights) < 1, support_mask
        if np.array_equal(support_mask, previous_mask):
            break
    return weights[:-1]


def _fit_platt_scaling(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to Platt's smoothed labels, which keep it from degenerating into a step function."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    # L2-regularize everything but the intercept, so that features that were constant in training have no effect.
    coefs = np.zeros(features.shape[1])
    penalty = np.diag([*np.ones(features.shape[1] - 1), 1e-6])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ coefs)
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (sample_weights * (targets - probs)) - penalty @ coefs
        )
        coefs += step / max(np.abs(step).max() / 2, 1)
    return coefs


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
