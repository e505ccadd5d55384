"""Language identification by whole words, backing off to character n-grams (Jauhiainen et al., "HeLI", 2016).

A word seen in any language is scored by its log frequency in each. An out-of-vocabulary word is scored by the mean
over its known n-grams, using the largest n with a match. Features unseen in a language get a fixed low frequency.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from wattloom.llm import ragged
from wattloom.llm.columns import (
    MAX_MODEL_BYTES,
    make_arrow_udf,
    fetch_model,
    pack_rows,
    summarise_batches,
    sanitised_text,
    with_struct_fields,
)
from wattloom.llm.words import (
    TextBatch,
    code_points,
    hash_strings,
    extract_letter_words,
)
from wattloom.session import staging

UNDETERMINED = "und"

# Bytes of text sampled per language. This is the only limit on the training data.
SAMPLE_BYTES = 16 * 2**20

# Upper bound on the size of one frequency entry in the model.
_FREQUENCY_BYTES = 20

# The score matrix grows with the number of languages, so above this many a batch is scored in chunks.
_LANGUAGES_PER_PART = 16

# Feature kinds in backoff order: 0 is the whole word, the others are n-gram lengths.
_BACKOFF = (0, 5, 4, 3, 2, 1)

# Pseudocount for an unseen feature, relative to the language with the most training text.
_UNSEEN_COUNT = 0.1


def _extract_features(words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature of one kind. For n > 1, words are space-padded at both ends."""
    if not kind:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    padding = " " if kind > 1 else ""
    padded = pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    lengths = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(lengths - kind + 1, 0)
    starts = ragged.ranges(ragged.lengths_to_offsets(lengths)[:-1], counts)
    ngrams = code_points(TextBatch.of(padded).data.tobytes().decode())[
        starts[:, None] + np.arange(kind)
    ]
    return np.repeat(np.arange(len(words)), counts), ragged.hash_rows(ngrams).view(
        np.int64
    )


@dataclass(frozen=True)
class _FeatureFrequencies:
    """Sparse map from each feature of one kind to its languages and log-frequency gains over the unseen baseline."""

    features: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _FeatureFrequencies:
        table = table.sort_by([("feature", "ascending"), ("language", "ascending")])
        feature, language, count = (
            table[name].to_numpy() for name in ("feature", "language", "count")
        )
        features, language_counts = np.unique(feature, return_counts=True)
        totals = np.bincount(language, count, minlength=1)
        gains = np.log(count / totals[language] * totals.max() / _UNSEEN_COUNT).astype(
            np.float32
        )
        return cls(
            features,
            ragged.lengths_to_offsets(language_counts).astype(np.int32),
            language,
            gains,
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each feature hash, or -1 if it was not seen in any language."""
        if not len(self.features):
            return np.full(len(hashes), -1)
        indices = np.minimum(
            np.searchsorted(self.features, hashes), len(self.features) - 1
        )
        return np.where(self.features[indices] == hashes, indices, -1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its ``languages`` in alphabetical order and their frequencies for each feature kind."""

    languages: tuple[str, ...]
    frequencies: dict[int, _FeatureFrequencies]

    def score_words(self, words: pa.Array) -> np.ndarray:
        """Return a (language, word) score matrix. A word with no known characters scores 0 in every language."""
        scores = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for kind in _BACKOFF:
            freqs = self.frequencies[kind]
            word_idx, hashes = _extract_features(words.take(unscored), kind)
            feature_idx = freqs.find(hashes)
            word_idx = unscored[word_idx[feature_idx >= 0]]
            feature_idx = feature_idx[feature_idx >= 0]
            match_counts = np.bincount(word_idx, minlength=len(words))
            lengths = freqs.offsets[feature_idx + 1] - freqs.offsets[feature_idx]
            word_idx = np.repeat(word_idx, lengths)
            entry_idx = ragged.ranges(freqs.offsets[feature_idx], lengths)
            flat_idx = (
                freqs.languages[entry_idx].astype(np.int64) * len(words) + word_idx
            )
            np.add.at(
                scores.ravel(),
                flat_idx,
                freqs.gains[entry_idx] / match_counts[word_idx],
            )
            unscored = unscored[match_counts[unscored] == 0]
        return scores


def _count_words(languages: pa.Array, strings: pa.Array) -> pa.StructArray:
    words = extract_letter_words(strings)
    pairs = (
        np.repeat(languages.to_numpy().astype(np.int64), words.counts) << 32 | words.ids
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    word = words.vocabulary.take(pairs & 0xFFFFFFFF).cast(pa.string())
    return ragged.to_struct_array(language=pairs >> 32, word=word, count=counts)


def _count_features(
    languages: pa.Array, words: pa.Array, counts: pa.Array
) -> pa.StructArray:
    """Count features per language. N-grams count once per distinct word, since unseen words resemble rare ones."""
    chunks = []
    for kind in _BACKOFF:
        word_idx, hashes = _extract_features(words, kind)
        pair_ids, pairs = ragged.factorize_rows(
            np.column_stack([languages.to_numpy()[word_idx], hashes])
        )
        totals = np.bincount(pair_ids, None if kind else counts.to_numpy()).astype(
            np.int64
        )
        kinds = np.full(len(pairs), kind)
        chunks.append(
            ragged.to_struct_array(
                language=pairs[:, 0], kind=kinds, feature=pairs[:, 1], count=totals
            )
        )
    return pa.concat_arrays(chunks)


def _sample_documents(
    labelled: DataFrame, sizes: pa.Table, sample_bytes: int
) -> DataFrame:
    """Sample documents by hash, returning their ``text`` and their ``language`` as a row index into ``sizes``."""
    indexed_sizes = sizes.append_column("language", pa.array(np.arange(len(sizes))))
    is_sampled = pmod(
        xxhash64("doc_id", "text"), 2**48
    ) / 2**48 < sample_bytes / col("size")
    joined = labelled.join(
        broadcast(labelled.sparkSession.createDataFrame(indexed_sizes)), "lang"
    )
    return joined.filter(is_sampled).select("language", sanitised_text().alias("text"))


def train(
    docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows where either is null or the text is empty.

    Samples about ``sample_bytes`` of whole documents per language, or all of them if there is less. Duplicate rows
    each count, and every word and n-gram in the sample is kept. Raises ``ValueError`` before collecting the model if
    it exceeds ``max_model_bytes``. Empty input produces a model with no languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "doc_id", col("lang").cast("string"), "text"
    )
    total = F.sum("count").alias("count")
    hint = "lower sample_bytes or raise max_model_bytes"
    with staging() as stage:
        sizes = stage(
            labelled.groupBy("lang")
            .agg(F.sum(octet_length("text")).alias("size"))
            .filter("size > 0")
        )
        sizes = fetch_model(
            sizes, octet_length("lang") + _FREQUENCY_BYTES, max_model_bytes, hint
        ).sort_by("lang")
        sample = _sample_documents(labelled, sizes, sample_bytes)
        words = summarise_batches(
            sample, _count_words, "language long, word string, count long"
        )
        words = words.groupBy("language", "word").agg(total)
        batch_counts = summarise_batches(
            words, _count_features, "language long, kind long, feature long, count long"
        )
        features = batch_counts.groupBy(
            col("language").cast("int"), col("kind").cast("byte"), "feature"
        ).agg(total)
        table = fetch_model(
            stage(features), lit(_FREQUENCY_BYTES), max_model_bytes, hint
        )
    frequencies = {
        kind: _FeatureFrequencies.of(table.filter(pc.field("kind") == kind))
        for kind in _BACKOFF
    }
    del table
    pa.default_memory_pool().release_unused()
    return LanguageModel(tuple(sizes["lang"].to_pylist()), frequencies)


def _predict(shared: Broadcast, strings: pa.Array) -> pa.StructArray:
    model = shared.value
    best_idx = np.full(len(strings), len(model.languages))
    score = np.zeros(len(strings))
    rows_with_letters = np.flatnonzero(
        pc.match_substring_regex(strings, r"\pL").to_numpy(zero_copy_only=False)
    )
    num_chunks = min(
        math.ceil(len(model.languages) / _LANGUAGES_PER_PART), len(rows_with_letters)
    )
    for row_idx in np.array_split(rows_with_letters, num_chunks) if num_chunks else ():
        words = extract_letter_words(strings.take(row_idx))
        word_scores = model.score_words(words.vocabulary)
        counts = np.maximum(words.counts, 1)
        # Words in a text are highly correlated, so the logits scale only with the square root of the word count.
        logits = np.array(
            [ragged.sum_per_list(row[words.ids], words.offsets) for row in word_scores]
        ) / np.sqrt(counts)
        coverage = (
            ragged.sum_per_list(word_scores.any(axis=0)[words.ids], words.offsets)
            / counts
        )
        best_idx[row_idx] = logits.argmax(axis=0)
        score[row_idx] = coverage / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    return ragged.to_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(best_idx), score=score
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` based only on each row's text, replacing any columns with those names.

    The score is the top language's probability among the model's languages, times the fraction of words the model
    could score, so text in an unknown script gets 0. Ties are broken alphabetically. Text that is null or has no
    letters is labelled ``und`` with score 0, as is all text if the model has no languages.
    Long texts are not truncated, duplicate rows get the same prediction, and empty input produces empty output.
    """
    spark = docs.sparkSession
    predict = partial(_predict, spark.sparkContext.broadcast(model))
    return with_struct_fields(
        docs,
        make_arrow_udf(spark, predict, "lang_pred string, score double")(
            sanitised_text()
        ),
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language is identified with a score of at least ``min_score``, unchanged.

    A model with no languages cannot make predictions, so all rows are kept.
    """
    if not model.languages:
        return docs
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return (
        identify_language(pack_rows(docs), model).filter(is_identified).select("row.*")
    )
