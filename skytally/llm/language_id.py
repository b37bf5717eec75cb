"""Identify the language of each word and the dominant language of each document.

A linear-chain conditional random field (CRF) scores each word by its prefixes, suffixes, n-grams
and lexicon membership, and scores language transitions between adjacent words. Short words shared
by several languages are thus resolved from context, while foreign passages are still detected.
Labelled documents are monolingual, so training splices runs of their words into synthetic
code-switched sequences, from which transition and feature weights are learned jointly.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm import arrays
from skytally.llm.arrays import (
    lengths_to_bounds,
    is_run_start,
    bounds_to_run_ids,
    concat_ranges,
    run_bounds,
    unpack,
)
from skytally.llm.corpus import with_batch_columns, draw, text_or_empty
from skytally.llm.crf import forward_backward

UNDETERMINED = "und"

_HASH_BITS = 18
_GRAM_BYTES = (1, 2, 3, 4)
_AFFIX_BYTES = (1, 2, 3, 4, 5)
_LEXICON_MIN_COUNT = 2

# Longer texts are split into several sequences to bound the number of forward-backward steps.
_CHAIN_WORDS = 1024

_TRAINING_CHAIN_WORDS = 64
_MEAN_RUN_WORDS = 16
_BATCH_WORDS = 4096
_EPOCHS, _LEAST_UPDATES = 2, 40
_FEATURE_RATE, _TRANSITION_RATE = 0.05, 0.3

_RESULT_SCHEMA = (
    "lang_pred string, score double,"
    " segments array<struct<lang: string, first_word: long, n_words: long>>"
)


class _Words(NamedTuple):
    """The concatenated words of a batch of texts, encoded as indices into `vocabulary`."""

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


def _tokenize_words(texts: pa.Array) -> _Words:
    """Split on whitespace, drop tokens with no letter, and keep lowercased letters and marks."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    is_word = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    letters = pc.replace_substring_regex(
        encoded.dictionary.filter(is_word), r"[^\pL\pM]+", ""
    )
    normalized = pc.dictionary_encode(pc.utf8_lower(letters))
    token_ids = encoded.indices.to_numpy()
    word_mask = is_word[token_ids]
    word_ids = normalized.indices.to_numpy()[
        (np.cumsum(is_word) - 1)[token_ids[word_mask]]
    ]
    bounds = lengths_to_bounds(word_mask)[
        lengths_to_bounds(tokens.value_lengths().to_numpy())
    ]
    return _Words(normalized.dictionary, word_ids, bounds)


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights, one row per language. `listed` is the word-by-language lexicon mask."""

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a (word indices, weight columns) pair for each feature type."""
        data, bounds = unpack(words)
        windows = arrays.sliding_uint64(data)
        lengths = np.diff(bounds)
        byte_to_word = bounds_to_run_ids(bounds)
        remaining_bytes = bounds[1:][byte_to_word] - np.arange(len(data))
        spans = [
            (np.flatnonzero(remaining_bytes >= size), size) for size in _GRAM_BYTES
        ]
        spans += [(bounds[:-1][lengths >= size], size) for size in _AFFIX_BYTES]
        spans += [(bounds[1:][lengths >= size] - size, size) for size in _AFFIX_BYTES]
        hashed_features = []
        for feature_type, (starts, size) in enumerate(spans):
            keys = windows[starts] & arrays.LOW_BYTE_MASKS[size] | np.uint64(
                feature_type << 48
            )
            columns = (keys * arrays.GOLDEN_GAMMA >> 64 - _HASH_BITS).view(np.int64)
            hashed_features.append((byte_to_word[starts], columns))

        lexicon_idx = pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()
        known_idx = np.flatnonzero(lexicon_idx >= 0)
        word_idx, lang_idx = np.nonzero(self.listed[lexicon_idx[known_idx]])
        return [*hashed_features, (known_idx[word_idx], (1 << _HASH_BITS) + lang_idx)]

    def word_scores(
        self, features: list[tuple[np.ndarray, np.ndarray]], n_words: int
    ) -> np.ndarray:
        """Sum each word's feature weights, returning one column per language."""
        scores = np.zeros((len(self.languages), n_words))
        for word_idx, columns in features:
            for lang_scores, weights in zip(scores, self.weights):
                lang_scores += np.bincount(word_idx, weights[columns], n_words)
        return scores.T

    def marginals(self, words: _Words) -> np.ndarray:
        """Return each word's language probabilities, conditioned on its whole sequence."""
        chunks = arrays.slice_by_bytes(words.vocabulary, 64 * 1024)
        scores = [
            self.word_scores(self.features(chunk), len(chunk)) for chunk in chunks
        ]
        n_sequences = -(-np.diff(words.bounds) // _CHAIN_WORDS)
        starts = np.repeat(
            words.bounds[:-1], n_sequences
        ) + _CHAIN_WORDS * concat_ranges(0, n_sequences)
        emissions = np.concatenate(scores).take(words.numbers, 0)
        bounds = np.append(starts, len(words.numbers))
        return forward_backward(emissions, bounds, self.transitions).marginals

    def label(self, texts: pa.Array) -> dict:
        """Compute the `identify_languages` output columns for a batch of texts."""
        words = _tokenize_words(texts)
        names = pa.array([*self.languages, UNDETERMINED])
        bounds, marginals = np.zeros_like(words.bounds), np.zeros((0, 1))
        if self.languages and len(words.numbers):
            bounds, marginals = words.bounds, self.marginals(words)
        doc_idx = bounds_to_run_ids(bounds)
        n_words = np.diff(bounds)
        expected_counts = np.column_stack(
            [np.bincount(doc_idx, probs, len(texts)) for probs in marginals.T]
        )
        labels = marginals.argmax(axis=1)
        runs = run_bounds(is_run_start(doc_idx, labels))
        return {
            "lang_pred": names.take(
                np.where(n_words > 0, expected_counts.argmax(axis=1), len(names) - 1)
            ),
            "score": np.minimum(
                expected_counts.max(axis=1) / np.maximum(n_words, 1), 1
            ),
            "segments": arrays.to_struct_lists(
                np.searchsorted(runs[:-1], bounds),
                lang=names.take(labels[runs[:-1]]),
                first_word=runs[:-1] - bounds[doc_idx[runs[:-1]]],
                n_words=np.diff(runs),
            ),
        }


def _shuffle_runs(bounds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Split each text into short runs, shuffle all runs, and return the word positions."""
    is_boundary = rng.random(bounds[-1] + 1) < 1 / _MEAN_RUN_WORDS
    is_boundary[bounds] = True
    runs = np.flatnonzero(is_boundary)
    order = rng.permutation(len(runs) - 1)
    return concat_ranges(runs[order], np.diff(runs)[order])


def _compute_gradients(
    model: LanguageModel, words: pa.Array, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute a batch's negative log-likelihood gradients for the weights and transitions."""
    encoded = pc.dictionary_encode(words)
    features = model.features(encoded.dictionary)
    word_ids = encoded.indices.to_numpy()
    scores = model.word_scores(features, len(encoded.dictionary))[word_ids]
    is_sequence_start = np.arange(len(words)) % _TRAINING_CHAIN_WORDS == 0
    posterior = forward_backward(
        scores, run_bounds(is_sequence_start), model.transitions
    )

    errors = posterior.marginals - np.eye(len(model.languages))[labels]
    word_idx, columns = map(np.concatenate, zip(*features))
    word_grads = (np.bincount(word_ids, error) for error in errors.T)
    weight_grads = [
        np.bincount(columns, grad[word_idx], model.weights.shape[1])
        for grad in word_grads
    ]
    positions = np.flatnonzero(~is_sequence_start)
    transition_grads = posterior.expected_moves(positions)
    np.subtract.at(transition_grads, (labels[positions - 1], labels[positions]), 1)
    return [np.array(weight_grads, np.float32), transition_grads]


def fit_language_model(
    texts: pa.Array, languages: list[str], seed: int = 0
) -> LanguageModel:
    """Fit the CRF with AdaGrad, maximising the conditional likelihood of spliced sequences."""
    names = sorted(set(languages))
    words = _tokenize_words(texts)
    labels = np.array([names.index(name) for name in languages], int)[
        bounds_to_run_ids(words.bounds)
    ]
    counts = np.zeros((len(words.vocabulary), len(names)), np.int32)
    np.add.at(counts, (words.numbers, labels), 1)
    in_lexicon = counts >= _LEXICON_MIN_COUNT
    weights = np.zeros((len(names), (1 << _HASH_BITS) + len(names)), np.float32)
    transitions = np.zeros((len(names), len(names)))
    in_any_lexicon = in_lexicon.any(axis=1)
    model = LanguageModel(
        names,
        words.vocabulary.filter(in_any_lexicon),
        in_lexicon[in_any_lexicon],
        weights,
        transitions,
    )

    batches = list(pairwise([*range(0, len(labels), _BATCH_WORDS), len(labels)]))
    epochs = max(_EPOCHS, _LEAST_UPDATES // len(batches)) if batches else 0
    param_groups = [(weights, _FEATURE_RATE), (transitions, _TRANSITION_RATE)]
    accumulators = [np.full_like(params, 0.1) for params, _ in param_groups]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = _shuffle_runs(words.bounds, rng)
        for start, end in batches:
            batch_idx = order[start:end]
            grads = _compute_gradients(
                model,
                words.vocabulary.take(words.numbers[batch_idx]),
                labels[batch_idx],
            )
            for (params, learning_rate), sum_squares, grad in zip(
                param_groups, accumulators, grads
            ):
                sum_squares += grad**2
                params -= learning_rate * grad / np.sqrt(sum_squares)
    return model


def train_language_model(
    labelled_df: DataFrame,
    max_documents: int = 1600,
    excerpt_chars: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows with non-null `text` and `lang`.

    Samples at most `max_documents` distinct texts, balanced across languages, and takes an excerpt
    of `excerpt_chars` characters from each at a random offset. These limits bound training memory.
    """
    valid_df = labelled_df.select("text", "lang").dropna()
    counts = dict(valid_df.groupBy("lang").count().collect())
    map_args = [
        F.lit(value)
        for lang, count in counts.items()
        for value in (lang, 1 / count / len(counts))
    ]
    sample_weight = F.create_map(*map_args).cast("map<string, double>")[F.col("lang")]
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    start = (max_offset * draw("text", seed=seed + 1)).cast("int") + 1
    sample = (
        valid_df.withColumn("turn", draw("text", seed=seed) / sample_weight)
        .filter(F.col("turn") < max_documents)
        .select("turn", "lang", F.substring("text", start, excerpt_chars).alias("text"))
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_documents)
        .toArrow()
    )
    return fit_language_model(
        sample["text"].combine_chunks(), sample["lang"].to_pylist(), seed
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `score` (the expected fraction of words in that language), and
    `segments` of consecutive words with the same label. Only `text` is read, without truncation.

    Text that is null or has no letters is labelled `und` with score 0, as is all text if the model
    has no languages. Ties go to the language that sorts first. Duplicate rows are each labelled,
    and existing columns with the same names are replaced.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return with_batch_columns(
        documents,
        text_or_empty(),
        lambda texts: model_bc.value.label(texts),
        _RESULT_SCHEMA,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least `min_score` in a known language, preserving their columns."""
    scored_df = identify_languages(
        documents.select(F.struct("*").alias("original"), "text"), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored_df.filter(is_confident).select("original.*")
