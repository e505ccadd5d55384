"""Toxic passage detection trained on document-level labels.

1. Each word is scored by its log-odds of appearing in a toxic rather than a clean document. Its Dirichlet prior is
   centred on the other words with the same stem, so a rare inflection of an insult inherits its score and a rare
   harmless word does not score highly by chance. The most toxic of those words is excluded from the prior, so a single
   insult does not inflate the scores of all words that share its prefix.
2. A text is a sequence of word scores, mostly slightly negative. Its passages are its maximal scoring segments.
3. In clean text of ``n`` words, about ``K * n * exp(-lambda * s)`` segments score above ``s`` (Karlin and Altschul,
   1990), so the maximum follows a Gumbel distribution. This gives each passage a p-value adjusted for text length.
4. Passage surprisals are aggregated into a document-level evidence score, which a logistic function maps to a
   probability.

Steps 3 and 4 are fitted on out-of-fold scores, so they generalise to unseen text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    octet_length,
    pmod,
    size,
    substring,
    transform,
    xxhash64,
)

from wattloom.functions.arrays import array_sum
from wattloom.llm import ragged
from wattloom.llm.columns import (
    MAX_MODEL_BYTES,
    make_arrow_udf,
    fetch_model,
    summarise_batches,
    sanitised_text,
    with_struct_fields,
)
from wattloom.llm.segments import find_maximal_segments
from wattloom.llm.words import extract_letter_words
from wattloom.session import staging

# Maximum number of labelled documents to sample. This is the only limit on the training data.
MAX_LABELLED_DOCS = 100_000

# Prefix lengths of a word's short and long stems.
_STEM_LETTERS = (4, 6)

# An unseen word is treated as an inflection of a root (a clearly toxic word) if it appends at most this many letters.
_SUFFIX_LETTERS = 3

# Minimum length and minimum smoothed toxic document rate for a word to qualify as a root.
_ROOT_LETTERS = 5
_ROOT_SHARE = 0.7

# The weight of the Dirichlet prior, in documents.
_PRIOR_DOCS = 5.0

# Only log-odds above this noise floor add to the score. Other words get a small penalty, which terminates passages.
_NOISE_LOG_ODDS = 1.25
_NEUTRAL_SCORE = -1 / 32
_MAX_SCORE = 6.0

# Lexicon variant ``v`` holds out fold ``v``. The last variant is trained on all folds.
_FOLDS = 5

_WORD_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class _LexiconEntries:
    """Lookup table with one score per key and lexicon variant."""

    keys: pa.Array
    scores: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _LexiconEntries:
        return cls(
            table["key"].combine_chunks(),
            pc.list_flatten(table["scores"]).to_numpy().reshape(-1, _FOLDS + 1),
        )

    def overrule(self, scores: np.ndarray, keys: pa.Array) -> None:
        indices = pc.index_in(keys, self.keys).fill_null(-1).to_numpy()
        scores[indices >= 0] = self.scores[indices[indices >= 0]]


@dataclass(frozen=True)
class Lexicon:
    """Scores for all stems and words in the training sample. A key is omitted only if its fallback scores match."""

    stems: tuple[_LexiconEntries, ...]
    roots: _LexiconEntries
    words: _LexiconEntries

    def score_words(self, words: pa.Array) -> np.ndarray:
        """Look up each word's score in every variant, falling back to its root and then its longest known stem."""
        scores = np.full((len(words), _FOLDS + 1), _NEUTRAL_SCORE, np.float32)
        for stem_length, stems in zip(_STEM_LETTERS, self.stems):
            stems.overrule(scores, pc.utf8_slice_codeunits(words, 0, stem_length))
        for suffix_length in range(_SUFFIX_LETTERS, 0, -1):
            self.roots.overrule(
                scores, pc.utf8_slice_codeunits(words, 0, -suffix_length)
            )
        self.words.overrule(scores, words)
        return scores


@dataclass(frozen=True)
class NullDistribution:
    """Null model for clean text: ``per_word`` segments per word, with exponential scores of rate ``decay``."""

    per_word: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the surprisal: the negative log of the segment's E-value in clean text of ``n_words`` words."""
        return self.decay * segment.score - log(self.per_word * col("n_words"))

    def evidence(self) -> Column:
        """Return ``log1p`` of the total surprisal of all ``passages`` with an E-value below one."""
        return log1p(
            array_sum(
                transform(
                    "passages", lambda passage: greatest(self.surprise(passage), lit(0))
                )
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, the null distribution of segment scores, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    chance: NullDistribution
    midpoint: float
    steepness: float


def _sample_labels(labels: DataFrame, max_docs: int) -> DataFrame:
    """Sample at most ``max_docs`` ids by hash and return them with their ``toxic`` label."""
    return (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )


def _build_training_set(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return ``fold``, ``toxic`` and ``text`` for the sampled ids. Identical texts are assigned to the same fold."""
    joined_df = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return joined_df.select(
        pmod(xxhash64("text"), _FOLDS).alias("fold"),
        "toxic",
        sanitised_text().alias("text"),
    )


def _count_documents(
    folds: pa.Array, toxic: pa.Array, strings: pa.Array
) -> pa.StructArray:
    """Compute each word's total and toxic document frequency per fold."""
    words = extract_letter_words(strings)
    doc_idx, word_ids = ragged.distinct_pairs(
        ragged.offsets_to_parent_indices(words.offsets), words.ids
    )
    bins = word_ids * _FOLDS + folds.to_numpy()[doc_idx]
    offsets = np.arange(len(words.vocabulary) + 1) * _FOLDS
    return ragged.to_struct_array(
        key=words.vocabulary.cast(pa.string()),
        seen=ragged.to_list_array(offsets, np.bincount(bins, minlength=offsets[-1])),
        toxic=ragged.to_list_array(
            offsets,
            np.bincount(bins[toxic.to_numpy()[doc_idx] > 0], minlength=offsets[-1]),
        ),
    )


def _sums_by_fold() -> list[Column]:
    return [
        array(*(F.sum(col(name)[fold]) for fold in range(_FOLDS))).alias(name)
        for name in ("toxic", "seen")
    ]


def _counts_per_variant(by_fold: pa.Table) -> np.ndarray:
    """Return each row's toxic and total document counts over each variant's training folds."""
    folds = [
        pc.list_flatten(by_fold[name]).fill_null(0).to_numpy().reshape(-1, _FOLDS)
        for name in ("toxic", "seen")
    ]
    held_out = np.pad(np.stack(folds, axis=2), ((0, 0), (0, 1), (0, 0)))
    return held_out.sum(axis=1, keepdims=True) - held_out


def _smoothed_rate(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    return (counts[..., 0] + _PRIOR_DOCS * prior) / (counts[..., 1] + _PRIOR_DOCS)


def _word_scores(toxic_rate: np.ndarray, base_rate: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        log_odds = np.log(toxic_rate * (1 - base_rate) / ((1 - toxic_rate) * base_rate))
    return np.clip(log_odds - _NOISE_LOG_ODDS, _NEUTRAL_SCORE, _MAX_SCORE).astype(
        np.float32
    )


def _stem_counts(
    child_counts: np.ndarray, stem_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each stem's total counts and the counts of its child key with the highest toxic document frequency."""
    sorted_counts = child_counts[np.argsort(stem_ids)]
    starts = ragged.lengths_to_offsets(np.bincount(stem_ids))[:-1]
    packed_max = np.maximum.reduceat(
        sorted_counts[..., 0] << 32 | sorted_counts[..., 1], starts
    )
    return np.add.reduceat(sorted_counts, starts), np.stack(
        np.divmod(packed_max, 2**32), axis=2
    )


def _build_lexicon_entries(base_rate: np.ndarray, word_counts: pa.Table) -> pa.Table:
    """Build ``key`` and ``scores`` for each lexicon ``part``. The input must include all words of its short stems."""
    parts = []

    def add_part(keys: pa.Array, scores: np.ndarray, mask: np.ndarray) -> None:
        lists = ragged.to_list_array(
            np.arange(len(keys) + 1) * (_FOLDS + 1), scores.ravel()
        )
        parts.append(
            pa.table(
                {"part": np.full(len(keys), len(parts)), "key": keys, "scores": lists}
            ).filter(mask)
        )

    def add_stems(
        keys: pa.Array, counts: np.ndarray, stem_lengths: tuple[int, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add entries for the stems of ``keys``. Return each key's prior and its out-of-vocabulary fallback scores."""
        if not stem_lengths:
            return np.broadcast_to(base_rate, counts.shape[:2]), np.float32(
                _NEUTRAL_SCORE
            )
        stems = pc.utf8_slice_codeunits(keys, 0, stem_lengths[-1]).dictionary_encode()
        stem_ids = stems.indices.to_numpy()
        totals, top_counts = _stem_counts(counts, stem_ids)
        prior, fallback_scores = add_stems(stems.dictionary, totals, stem_lengths[:-1])
        scores = _word_scores(_smoothed_rate(totals - top_counts, prior), base_rate)
        add_part(stems.dictionary, scores, (scores != fallback_scores).any(axis=1))
        own_counts = counts * (counts != top_counts[stem_ids]).any(
            axis=2, keepdims=True
        )
        return (
            _smoothed_rate(
                (totals - top_counts)[stem_ids] - own_counts, prior[stem_ids]
            ),
            scores[stem_ids],
        )

    words = word_counts["key"].combine_chunks()
    counts = _counts_per_variant(word_counts)
    prior, fallback_scores = add_stems(words, counts, _STEM_LETTERS)
    toxic_rate = _smoothed_rate(counts, prior)
    scores = _word_scores(toxic_rate, base_rate)
    is_root = (pc.utf8_length(words).to_numpy() >= _ROOT_LETTERS) & (
        toxic_rate[:, _FOLDS] >= _ROOT_SHARE
    )
    add_part(words, scores, is_root)

    # A known word that extends a root always needs an entry, or it would be scored as an inflection of that root.
    needs_entry = (scores != fallback_scores).any(axis=1)
    for suffix_length in range(1, _SUFFIX_LETTERS + 1):
        needs_entry |= np.asarray(
            pc.is_in(
                pc.utf8_slice_codeunits(words, 0, -suffix_length), words.filter(is_root)
            )
        )
    add_part(words, scores, needs_entry)
    return pa.concat_tables(parts)


def _fit_lexicon(training_df: DataFrame, max_bytes: int) -> Lexicon:
    """Fit the lexicon, partitioning the vocabulary by short stem since only words sharing one affect each other."""
    counts_df = summarise_batches(
        training_df, _count_documents, "key string, seen array<long>, toxic array<long>"
    )
    with staging() as stage:
        words = stage(counts_df.groupBy("key").agg(*_sums_by_fold()))
        totals = words.agg(count("*").alias("words"), *_sums_by_fold()).toArrow()
        toxic, seen = _counts_per_variant(totals)[0].T
        num_batches = totals["words"][0].as_py() // _WORD_BATCH_SIZE + 1
        entries = words.groupBy(
            pmod(xxhash64(substring("key", 1, _STEM_LETTERS[0])), num_batches)
        ).applyInArrow(
            lambda batch: _build_lexicon_entries((toxic + 1) / (seen + 2), batch),
            "part long, key string, scores array<float>",
        )
        entry_bytes = octet_length("key") + 4 * (_FOLDS + 2)
        error_hint = "lower max_docs or raise max_model_bytes"
        table = fetch_model(stage(entries), entry_bytes, max_bytes, error_hint)
    *stems, roots, words = (
        _LexiconEntries.of(table.filter(pc.field("part") == i))
        for i in range(len(_STEM_LETTERS) + 2)
    )
    return Lexicon(tuple(stems), roots, words)


def _find_segments_batch(
    shared: Broadcast, variants: pa.Array, strings: pa.Array
) -> pa.StructArray:
    words = extract_letter_words(strings)
    vocabulary_scores = shared.value.score_words(words.vocabulary.cast(pa.string()))
    scores = vocabulary_scores[words.ids, np.repeat(variants.to_numpy(), words.counts)]
    segments = [
        (
            words.offsets[doc_idx] + segment.start,
            words.offsets[doc_idx] + segment.stop,
            segment.score,
        )
        for doc_idx in np.flatnonzero(ragged.sum_per_list(scores > 0, words.offsets))
        for segment in find_maximal_segments(
            scores[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
        )
    ]
    starts, stops, segment_scores = np.array(segments).reshape(-1, 3).T
    passages = words.spans(
        starts.astype(np.int64), stops.astype(np.int64), score=segment_scores
    )
    return ragged.to_struct_array(n_words=words.counts, passages=passages)


def _with_segments(docs: DataFrame, lexicon: Lexicon, variant: Column) -> DataFrame:
    spark = docs.sparkSession
    schema = "n_words long, passages array<struct<start: int, end: int, score: double>>"
    segments_udf = make_arrow_udf(
        spark,
        partial(_find_segments_batch, spark.sparkContext.broadcast(lexicon)),
        schema,
    )
    return with_struct_fields(docs, segments_udf(variant, sanitised_text()))


def _fit_null_distribution(clean_df: DataFrame) -> NullDistribution:
    """Fit by maximum likelihood. A pseudocount (one segment of score 1 in 1,000 words) handles having no segments."""
    sums = clean_df.agg(
        F.sum(size("passages")), F.sum(array_sum("passages.score")), F.sum("n_words")
    ).first()
    segments, score, words = (value or 0 for value in sums)
    return NullDistribution(
        per_word=(segments + 1) / (words + 1000),
        decay=round((segments + 1) / (score + 1), 6),
    )


def _fit_logistic(scored_df: DataFrame, evidence: Column) -> tuple[float, float]:
    """Grid-search for the midpoint and steepness that minimise log loss over a histogram of the evidence.

    One pseudo-observation per class regularises the fit when labels are scarce or all belong to one class.
    """
    histogram = (
        scored_df.groupBy(F.round(evidence * 50) / 50, "toxic").count().collect()
    )
    bin_values, toxic, counts = np.array(
        sorted([*histogram, (1.0, 0, 1), (2.5, 1, 1)])
    ).T
    midpoint, steepness = (
        axis.ravel()
        for axis in np.meshgrid(np.linspace(0, 6, 121), np.geomspace(0.5, 16, 26))
    )
    margins = steepness[:, None] * (bin_values - midpoint[:, None]) * (2 * toxic - 1)
    best_idx = (np.logaddexp(0, -margins) @ counts).argmin()
    return float(midpoint[best_idx]), float(steepness[best_idx])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_LABELLED_DOCS,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> ToxicityModel:
    """Train a model on at most ``max_docs`` documents sampled from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels and labels with a null or unmatched id are skipped. An id with conflicting labels is treated as toxic.
    The vocabulary covers every whole word in the sample, regardless of frequency or length. A lexicon larger than
    ``max_model_bytes`` raises ``ValueError`` before it is collected. With no labels, the model flags nothing as toxic.
    The corpus is scanned once.
    """
    with staging() as stage:
        training_df = stage(
            _build_training_set(docs, stage(_sample_labels(labels, max_docs)))
        )
        lexicon = _fit_lexicon(training_df, max_model_bytes)
        scored_df = stage(
            _with_segments(training_df, lexicon, col("fold")).drop("text")
        )
        null_distribution = _fit_null_distribution(scored_df.filter(col("toxic") == 0))
        return ToxicityModel(
            lexicon,
            null_distribution,
            *_fit_logistic(scored_df, null_distribution.evidence()),
        )


def score_documents(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add or replace the ``n_words``, ``score`` and ``passages`` columns, using only each row's text.

    ``score`` is the probability that the document is toxic. ``passages`` are its segments with a ``p_value`` of at most
    ``significance``, with ``start`` and ``end`` in code points. Score ties are resolved in favour of the shorter
    segment. Null or empty text gets no passages and the model's minimum score. Long texts are scanned without
    truncation, and the results are adjusted for length. Duplicate rows get identical results, and empty input produces
    empty output.
    """

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", -expm1(-exp(-model.chance.surprise(segment)))
        )

    return _with_segments(docs, model.lexicon, lit(_FOLDS)).withColumns(
        {
            "score": 1
            / (1 + exp(model.steepness * (model.midpoint - model.chance.evidence()))),
            "passages": F.filter(
                transform("passages", with_p_value), lambda x: x.p_value <= significance
            ),
        }
    )
