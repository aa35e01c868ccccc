"""A support vector machine (SVM) that classifies sentences as toxic or clean.

The kernel between two sentences is the sum of the subsequence kernels of their words, approximated
with Nyström landmarks. A sentence's margin is then a sum over its words, so each task evaluates the
kernel once per distinct word.

Labels may apply to sentences or whole documents. Training uses multiple-instance learning (Andrews
et al., 2002): every sentence in a clean text is negative, and the highest-scoring sentences in a
toxic text are labelled positive.
"""

import random
import string
import unicodedata
from collections import Counter
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from monthfold.llm.linear import fit_linear, sigmoid, squared_hinge
from monthfold.llm.string_kernel import LandmarkKernel
from monthfold.llm.tasks import BoundedCache, release_memory
from monthfold.llm.words import (
    Words,
    runs_to_binary,
    distinct,
    arrow_to_numpy,
    positions_in_runs,
    binary_to_runs,
    run_offsets,
)

# Text without sentence-ending punctuation is split into sentences of this many words.
_MAX_SENTENCE_LENGTH = 24
# Maps leetspeak digits to the letters they represent.
_LEET_TO_LETTER = np.frombuffer(bytes.maketrans(b"013457", b"oieast"), np.uint8)
_TRAINING_ROUNDS = 3
# Sigmoid scale: how fast a sentence's score rises from 0 to 1 between margins of -1 and 1.
_STEEPNESS = 6


@dataclass(frozen=True)
class Sentences:
    """The distinct words and source text index of each sentence in a batch of texts.

    Words are lowercased and stripped of non-alphanumeric characters. Runs of three or more
    single-character words are merged into one word.
    """

    words: Words
    texts: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        raw = Words.of(texts)
        normalized = _normalize_spellings(raw.vocabulary)
        word_lengths = arrow_to_numpy(pc.utf8_length(normalized))[raw.codes]
        is_sentence_end = arrow_to_numpy(
            pc.match_substring_regex(raw.vocabulary, r"[.!?]$")
        )[raw.codes]
        codes = raw.codes[word_lengths > 0]
        text_ids = raw.owners[word_lengths > 0]
        sentence_ids = np.cumsum(np.roll(is_sentence_end, 1) | (raw.places == 0))[
            word_lengths > 0
        ]

        run_starts, run_lengths = _find_single_char_runs(
            word_lengths[word_lengths > 0] == 1, text_ids
        )
        run_indices = np.repeat(run_starts, run_lengths) + positions_in_runs(
            run_lengths
        )
        runs = pa.LargeListArray.from_arrays(
            np.cumsum([0, *run_lengths]), normalized.take(codes[run_indices])
        )
        codes[run_indices] = np.repeat(
            len(normalized) + np.arange(len(run_lengths)), run_lengths
        )
        sentence_ids[run_indices] = np.repeat(sentence_ids[run_starts], run_lengths)
        encoded = pa.concat_arrays(
            [normalized, pc.binary_join(runs, "")]
        ).dictionary_encode()

        is_sentence_start = (
            positions_in_runs(np.bincount(sentence_ids)) % _MAX_SENTENCE_LENGTH == 0
        )
        pairs = distinct(
            (np.cumsum(is_sentence_start) - 1) << 32
            | arrow_to_numpy(encoded.indices)[codes]
        )
        # Punctuation-only words appear in no sentence but still need a non-empty vocabulary entry.
        vocabulary = pc.utf8_rpad(encoded.dictionary, 1)
        words = Words(vocabulary, pairs & 0xFFFFFFFF, np.bincount(pairs >> 32))
        return cls(words, text_ids[is_sentence_start], len(texts))

    def spelled(self, sentence_ids: np.ndarray) -> list[np.ndarray]:
        """Return the words of the given sentences as arrays of strings."""
        words = self.words
        ends = np.cumsum(self.words.lengths)
        vocabulary = arrow_to_numpy(words.vocabulary)
        return [
            vocabulary[words.codes[ends[i] - words.lengths[i] : ends[i]]]
            for i in sentence_ids
        ]

    def sums(self, word_scores: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.words.owners, word_scores[self.words.codes], len(self.texts)
        )

    def strongest_uses(self, word_scores: np.ndarray) -> np.ndarray:
        """Return the index in `words.codes` of the highest-scoring word of each text with words."""
        scores = word_scores[self.words.codes]
        text_ids = self.texts[self.words.owners]
        max_scores = np.full(self.n_texts, -np.inf)
        np.maximum.at(max_scores, text_ids, scores)
        indices = np.flatnonzero(scores == max_scores[text_ids])
        return indices[np.diff(text_ids[indices], prepend=-1) > 0]

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return per-text features: an intercept and the max, log1p(sum) and sqrt(mean) of sentence scores."""
        scores = sigmoid(_STEEPNESS * margins)
        np.maximum.at(max_scores := np.zeros(self.n_texts), self.texts, scores)
        # Exclude clean sentences so that their scores don't accumulate in long texts.
        total = np.bincount(self.texts, scores * (margins > -0.5), self.n_texts)
        mean = total / np.maximum(1, np.bincount(self.texts, minlength=self.n_texts))
        return np.column_stack(
            [np.ones(self.n_texts), max_scores, np.log1p(total), np.sqrt(mean)]
        )


@dataclass(frozen=True)
class SentenceSVM:
    """A fitted SVM with one weight per landmark and a bias."""

    kernel: LandmarkKernel
    weights: np.ndarray
    bias: float
    _memo: BoundedCache = field(default_factory=BoundedCache, init=False, repr=False)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        sentences = Sentences.of(texts)
        words = arrow_to_numpy(sentences.words.vocabulary).tolist()
        word_scores = np.array(self._memo.apply(self._score_words, words))
        return sentences.evidence(self.bias + sentences.sums(word_scores))

    def _score_words(self, words: list[str]) -> list[float]:
        return self.kernel.weighted_sums(words, self.weights).tolist()


def fit_sentence_svm(
    texts: pa.Array,
    toxic: np.ndarray,
    n_landmarks: int,
    max_clean_sentences: int | None,
    max_toxic_sentences: int | None,
) -> SentenceSVM | None:
    """Train the SVM by alternating between labelling sentences and refitting.

    The limits apply to sentences sampled in addition to each text's highest-scoring one. None means
    no limit.
    """
    is_original = ~_flag_near_duplicates(texts, toxic)
    sentences = Sentences.of(texts.filter(is_original))
    toxic = toxic[is_original]
    words = sentences.words
    sentence_in_toxic_text = toxic[sentences.texts]
    if sentence_in_toxic_text.all() or not sentence_in_toxic_text.any():
        return None

    rng = random.Random(0)
    vocabulary = arrow_to_numpy(words.vocabulary)
    word_in_toxic_text = sentence_in_toxic_text[words.owners]
    negative_ids = _sample_indices(
        np.flatnonzero(~sentence_in_toxic_text), max_clean_sentences, rng
    )
    prior_scores = _word_toxicity_scores(sentences, toxic)
    svm_scores = np.zeros(len(vocabulary))
    for rounds_left in reversed(range(_TRAINING_ROUNDS)):
        release_memory()
        # Besides each text's top word, select words with a high count-based score. The threshold is
        # lower for words that the SVM also scores highly.
        is_candidate = (prior_scores > np.where(svm_scores > 0.5, 0.5, 0.8))[
            words.codes
        ] & word_in_toxic_text
        combined_scores = svm_scores + prior_scores
        extra_indices = _sample_indices(
            np.flatnonzero(is_candidate), max_toxic_sentences, rng
        )
        word_indices = np.union1d(
            sentences.strongest_uses(combined_scores), extra_indices
        )
        word_indices = word_indices[
            np.argsort(-combined_scores[words.codes[word_indices]], kind="stable")
        ]
        candidates, sentence_ids = (
            vocabulary[words.codes[word_indices]],
            words.owners[word_indices],
        )
        is_positive = word_in_toxic_text[word_indices]
        negative_ids = np.union1d(negative_ids, sentence_ids[~is_positive])
        kernel = LandmarkKernel(
            _select_landmarks(
                candidates[is_positive], candidates[~is_positive], n_landmarks
            )
        )

        positives = sentences.spelled(sentence_ids[is_positive])
        positives += [
            [
                _perturb_word(word, rng) if word == candidate else word
                for word in sentence
            ]
            for sentence, candidate in zip(positives, candidates[is_positive])
        ]
        weights, bias = _separate(kernel, positives, sentences.spelled(negative_ids))
        if rounds_left:
            svm_scores = kernel.weighted_sums(vocabulary, weights)
    return SentenceSVM(kernel, weights, bias)


def _normalize_spellings(words: pa.Array) -> pa.Array:
    normalized = [
        unicodedata.normalize("NFKC", word).lower() for word in arrow_to_numpy(words)
    ]
    stripped = pc.replace_substring_regex(
        pa.array(normalized, pa.string()), r"[^\pL\pM\pN]+", ""
    )
    content, lengths = binary_to_runs(stripped, np.uint8)
    return runs_to_binary(_LEET_TO_LETTER[content], lengths).cast(pa.string())


def _find_single_char_runs(
    is_single_char: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of three or more single-character words within a text."""
    indices = np.flatnonzero(is_single_char)
    run_starts = np.flatnonzero(np.diff(indices + text_ids[indices], prepend=-2) > 1)
    run_lengths = np.diff(run_starts, append=len(indices))
    return indices[run_starts[run_lengths >= 3]], run_lengths[run_lengths >= 3]


def _flag_near_duplicates(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Flag texts that share a MinHash value with an earlier text of the same class.

    Without deduplication, every word in a heavily duplicated toxic text would score as toxic.
    """
    words = Words.of(texts).hashed()
    is_duplicate = np.zeros(len(texts), bool)
    for n in (4, 5, 6):
        min_hashes = np.arange(len(texts)) + 2**62
        is_complete = words.places >= n - 1
        np.minimum.at(
            min_hashes,
            words.owners[is_complete],
            words.gram_hashes(n).view(np.int64)[is_complete],
        )
        is_duplicate |= pd.MultiIndex.from_arrays([min_hashes, toxic]).duplicated()
    return is_duplicate


def _word_toxicity_scores(sentences: Sentences, toxic: np.ndarray) -> np.ndarray:
    """Score each word from 0 to 1 by the smoothed toxicity rate of texts containing it or its stem."""
    words, scores = sentences.words, 0
    for stem_length in (4, 5, 6, 7, 100):
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, stem_length
        ).dictionary_encode()
        stem_ids = arrow_to_numpy(stems.indices)
        text_stem_pairs = distinct(
            sentences.texts[words.owners] << 32 | stem_ids[words.codes]
        )
        doc_freq = np.bincount(
            text_stem_pairs & 0xFFFFFFFF, minlength=len(stems.dictionary)
        )
        toxic_freq = np.bincount(
            text_stem_pairs & 0xFFFFFFFF,
            toxic[text_stem_pairs >> 32],
            len(stems.dictionary),
        )
        # Weight clean texts more heavily, and smooth the scores of rare stems towards zero.
        scores = np.maximum(
            scores,
            (toxic_freq / (toxic_freq + 3 * (doc_freq - toxic_freq) + 5))[stem_ids],
        )
    return scores


def _sample_indices(
    places: np.ndarray, count: int | None, rng: random.Random
) -> np.ndarray:
    if count is None:
        return places
    return places[rng.sample(range(len(places)), min(len(places), count))]


def _select_landmarks(
    toxic_words: np.ndarray, hard_negatives: np.ndarray, count: int
) -> list[str]:
    """Select landmarks mainly from the most frequent toxic words, then from hard negatives."""
    top_toxic_words = [
        word for word, _ in Counter(toxic_words).most_common(count - count // 3)
    ]
    return [*dict.fromkeys([*top_toxic_words, *hard_negatives])][:count]


def _perturb_word(word: str, rng: random.Random) -> str:
    """Insert a random character, or sometimes delete one if the word is long enough to stay readable."""
    position = rng.randint(1, max(1, len(word) - 1))
    if len(word) > 6 and rng.random() < 0.3:
        return word[:position] + word[position + 1 :]
    return (
        word[:position]
        + rng.choice(string.ascii_lowercase + string.digits)
        + word[position:]
    )


def _separate(
    kernel: LandmarkKernel, toxic: list, clean: list
) -> tuple[np.ndarray, float]:
    """Fit the SVM on tokenized sentences and return the landmark weights and bias."""
    feature_map = kernel.nystrom_map()
    sentences = [*toxic, *clean]
    features = np.ones((len(sentences), feature_map.shape[1] + 1), np.float32)
    for rows in batched(range(len(sentences)), 1000):
        words = Words.from_lists(
            pa.array([sentences[row] for row in rows], pa.list_(pa.string()))
        )
        kernel_matrix = kernel.matrix(arrow_to_numpy(words.vocabulary))
        sentence_codes = np.split(words.codes, run_offsets(words.lengths)[1:])
        features[rows, :-1] = [
            kernel_matrix[codes].sum(axis=0) for codes in sentence_codes
        ] @ feature_map
    coefficients = fit_linear(
        features, np.arange(len(features)) < len(toxic), squared_hinge, 0.2
    )
    return feature_map @ coefficients[:-1], float(coefficients[-1])
