"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language from its affixes, character n-grams and lexicon matches. Learned transition scores
encourage adjacent words to share a label, which segments mixed-language text into spans. Each document has only
one label, so the CRF is trained on synthetic code-switched sequences built from the documents.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from placewright.llm.batches import (
    BatchFunction,
    run_indices_and_positions,
    iter_slices,
    sanitized_text,
    with_batch_columns,
)
from placewright.llm.chain import ChainPosterior
from placewright.llm.fitting import SampleLimits, draw_sample, minimize
from placewright.llm.words import TokenizedTexts, lower_letter

UNDETERMINED = "und"
_NUM_HASH_FEATURES = 1 << 18
_AFFIX_SIZES = (3, 4)
_NGRAM_SIZES = (1, 2, 3)
_MEAN_RUN_WORDS = 10
_RUNS_PER_SEQUENCE = 3
_RIDGE = 1.0
_ITERATIONS = 30


class Lexicons:
    """Per-language sets of words sampled at least twice. Rarer words train the CRF on out-of-vocabulary input."""

    def __init__(self, hashes_by_language: list[np.ndarray]):
        word_counts = [
            np.unique(hashes, return_counts=True) for hashes in hashes_by_language
        ]
        vocabularies = [hashes[counts > 1] for hashes, counts in word_counts]
        self._words = pd.Index(
            np.concatenate([np.empty(0, np.uint64), *vocabularies])
        ).unique()
        # A failed lookup returns -1, which selects the extra all-False row at the end.
        self._listed = np.zeros((len(self._words) + 1, len(vocabularies)), bool)
        for language, hashes in enumerate(vocabularies):
            self._listed[self._words.get_indexer(hashes), language] = True

    def listings(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word indices and language indices of all lexicon matches."""
        return np.nonzero(self._listed[self._words.get_indexer(hashes)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. `weights` has one row per language and one column per feature id seen in training (`slots`)."""

    languages: list[str]
    lexicons: Lexicons
    slots: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def labeller(self) -> BatchFunction:
        """Return a batch function that predicts the language, score and spans of each text."""
        columns = np.full(_NUM_HASH_FEATURES + len(self.languages), -1, np.int32)
        columns[self.slots] = np.arange(len(self.slots))
        weights = np.pad(self.weights, ((0, 0), (0, 1)))
        names = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
            scorable = [
                text if self.languages and any(map(str.isalpha, text)) else ""
                for text in texts.to_pylist()
            ]
            words = TokenizedTexts(pa.array(scorable), lower_letter)
            counts = np.diff(words.bounds)
            is_text_start = np.diff(words.text, prepend=-1) != 0
            text_labels = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            word_labels = words.form
            if counts.any():
                form_ids, feature_ids = _extract_features(words, self.lexicons)
                probs = ChainPosterior(
                    _emission_scores(weights, words, form_ids, columns[feature_ids]),
                    self.transitions,
                    is_text_start,
                ).marginals()
                mean_probs = (
                    np.add.reduceat(probs, np.flatnonzero(is_text_start), axis=1)
                    / counts[counts > 0]
                )
                text_labels[counts > 0], scores[counts > 0] = mean_probs.argmax(
                    axis=0
                ), mean_probs.max(axis=0).clip(0, 1)
                word_labels = probs.argmax(axis=0)
            return [
                names.take(text_labels),
                scores,
                _build_spans(words, is_text_start, word_labels, names),
            ]

        return predict_batch


def fit_languages(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(4_000, 8 << 20),
    training_words: int = 60_000,
) -> LanguageModel:
    """Train a model to predict `lang` on a size-limited sample of documents with a non-null id, text and language.

    Lexicons are built from the whole sample. Weights are fitted on word runs totalling about `training_words` words.
    """
    sample = draw_sample(docs, docs, "lang", limits)
    corpora = {
        name: _LanguageCorpus(sample.texts.filter(sample.labels == name))
        for name in np.unique(sample.labels)
    }
    corpora = {
        str(name): corpus for name, corpus in corpora.items() if len(corpus.hashes)
    }
    lexicons = Lexicons([corpus.hashes for corpus in corpora.values()])
    if not corpora:
        return LanguageModel(
            [], lexicons, np.empty(0, int), np.empty((0, 0)), np.empty((0, 0))
        )
    sequences, labels = _generate_code_switched_texts(
        list(corpora.values()), training_words
    )
    return LanguageModel(
        list(corpora),
        lexicons,
        *_fit_crf(TokenizedTexts(sequences, lower_letter), labels, lexicons),
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed only from the full `text`.

    `lang_pred` is the language with the largest expected fraction of words, with ties broken alphabetically, and
    `score` is that fraction. `spans` lists runs of words with the same most likely `lang`, with `start` and `end`
    character offsets. Null texts and texts without letters get "und", 0 and no spans, as do all texts if the model
    has no languages. Rows are processed independently without a shuffle, so duplicates and empty input need no
    special handling. Other columns, null or not, pass through unless they share a name with an output column.
    """
    schema = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    return with_batch_columns(docs, sanitized_text(), schema, model.labeller)


class _LanguageCorpus:
    """The sampled texts of one language, concatenated into a single word sequence."""

    def __init__(self, texts: pa.Array):
        self._text = " ".join(texts.to_pylist())
        starts = []
        hashes = []
        offset = 0
        for chunk in iter_slices(texts):
            words = TokenizedTexts(chunk, lower_letter)
            starts.append(words.position - 1 + offset)
            hashes.append(words.hash[words.form])
            offset += words.origin[-1] - 1
        self._starts = np.concatenate([*starts, [len(self._text)]])
        self.hashes = np.concatenate(hashes)

    def run(self, start: int, num_words: int) -> str:
        """Return the text of `num_words` consecutive words, beginning at word index `start`."""
        return self._text[self._starts[start] : self._starts[start + num_words]]


def _generate_code_switched_texts(
    corpora: list[_LanguageCorpus], word_count: int
) -> tuple[pa.Array, np.ndarray]:
    """Concatenate word runs from random languages and return the resulting texts with per-word language labels."""
    rng = np.random.default_rng(0)
    word_count = min(word_count, 10 * sum(len(corpus.hashes) for corpus in corpora))
    languages = rng.permutation(max(len(corpora), word_count // _MEAN_RUN_WORDS)) % len(
        corpora
    )
    corpus_sizes = np.array([len(corpus.hashes) for corpus in corpora])[languages]
    lengths = np.minimum(
        rng.geometric(1 / _MEAN_RUN_WORDS, len(languages)), corpus_sizes
    )
    offsets = rng.integers(corpus_sizes - lengths + 1)
    runs = [
        corpora[language].run(offset, length)
        for language, offset, length in zip(languages, offsets, lengths)
    ]
    texts = [
        " ".join(runs[start : start + _RUNS_PER_SEQUENCE])
        for start in range(0, len(runs), _RUNS_PER_SEQUENCE)
    ]
    return pa.array(texts), np.repeat(languages, lengths)


def _fit_crf(
    words: TokenizedTexts, labels: np.ndarray, lexicons: Lexicons
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximize the L2-regularized conditional log-likelihood and return the feature ids, weights and transitions."""
    form_ids, feature_ids = _extract_features(words, lexicons)
    columns, feature_ids = pd.factorize(feature_ids)
    num_labels = labels.max() + 1
    is_text_start = np.diff(words.text, prepend=-1) != 0
    one_hot = labels == np.arange(num_labels)[:, None]
    true_transitions = (one_hot[:, :-1] & ~is_text_start[1:]).astype(float) @ one_hot[
        :, 1:
    ].T

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, weights = np.hsplit(params.reshape(num_labels, -1), [num_labels])
        emissions = _emission_scores(weights, words, form_ids, columns)
        posterior = ChainPosterior(emissions, transitions, is_text_start)
        loss = (
            posterior.log_partition()
            - emissions[one_hot].sum()
            - (transitions * true_transitions).sum()
        )
        form_grads = [
            np.bincount(words.form, residual)
            for residual in posterior.marginals() - one_hot
        ]
        weight_grads = [
            np.bincount(columns, residual[form_ids]) for residual in form_grads
        ]
        grad = np.hstack(
            [posterior.expected_transitions() - true_transitions, weight_grads]
        ).ravel()
        return loss + _RIDGE / 2 * (params**2).sum(), grad + _RIDGE * params

    fitted_params = minimize(
        objective, np.zeros(num_labels * (num_labels + len(feature_ids))), _ITERATIONS
    )
    transitions, weights = np.hsplit(
        fitted_params.reshape(num_labels, -1), [num_labels]
    )
    return feature_ids, weights, transitions


def _extract_features(
    words: TokenizedTexts, lexicons: Lexicons
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word form ids and feature ids. Lexicon feature ids follow the hashed ones."""
    hashes = [
        affix(size) for size in _AFFIX_SIZES for affix in (words.prefix, words.suffix)
    ]
    forms = [np.arange(len(words.hash))] * len(hashes)
    for size in _NGRAM_SIZES:
        # N-grams include the spaces around a word, so they also capture its shortest affixes.
        form_ids, offsets = run_indices_and_positions(
            words.end - words.start + 3 - size
        )
        start = words.start[form_ids] + offsets - 1
        forms.append(form_ids)
        hashes.append(words.stretch(start, start + size))
    matched_forms, language_ids = lexicons.listings(words.hash)
    hashed_feature_ids = np.concatenate(hashes).view(np.int64) & (
        _NUM_HASH_FEATURES - 1
    )
    return np.concatenate([*forms, matched_forms]), np.append(
        hashed_feature_ids, _NUM_HASH_FEATURES + language_ids
    )


def _emission_scores(
    weights: np.ndarray,
    words: TokenizedTexts,
    form_ids: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    return np.array(
        [
            np.bincount(form_ids, language_weights[columns])[words.form]
            for language_weights in weights
        ]
    )


def _build_spans(
    words: TokenizedTexts,
    is_text_start: np.ndarray,
    labels: np.ndarray,
    names: pa.Array,
) -> pa.Array:
    is_span_start = is_text_start | (labels != np.roll(labels, 1))
    first_word = np.flatnonzero(is_span_start)
    last_word = np.flatnonzero(np.roll(is_span_start, -1))
    text_offset = words.origin[words.text[first_word]]
    end = words.position[last_word] + (words.end - words.start)[words.form[last_word]]
    fields = [
        words.position[first_word] - text_offset,
        end - text_offset,
        names.take(labels[first_word]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(np.searchsorted(first_word, words.bounds), spans)
