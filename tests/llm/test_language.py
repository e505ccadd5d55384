"""Tests for language identification against a reference backoff implementation and on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    collect_by_doc_id,
    generate_random_strings,
    table,
)
from wattloom.llm import language, queries

SYLLABLES = {
    "aa": "ka lo mi ten ru sha",
    "bb": "ka lo zé qui bu ör",
    "cc": "да не ко ры ли",
}
SCHEMA = "doc_id long, lang string, text string"


@pytest.fixture(scope="module")
def training_rows():
    generators = {
        lang: TextGenerator(1, syllables, words=150)
        for lang, syllables in SYLLABLES.items()
    }
    return [
        (doc_id, lang, generator.text(60))
        for doc_id in range(20)
        for lang, generator in generators.items()
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    invalid_rows = [(None, None, "kalo kalo"), (50, "dd", None), (51, "ee", "")]
    return language.train(table(spark, SCHEMA, training_rows + invalid_rows))


def features(word, ngram_size):
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
        if ngram_size
        else [word]
    )


def count_features(words, ngram_size):
    return Counter(
        feature
        for word in (set(words) if ngram_size else words)
        for feature in features(word, ngram_size)
    )


@pytest.fixture(scope="module")
def plain_scores(training_rows):
    """Return a reference scorer mapping a word to the n-gram size used (0 for whole words) and per-language scores."""
    tokens = {
        lang: " ".join(
            text for _, label, text in training_rows if label == lang
        ).split()
        for lang in SYLLABLES
    }
    counts_by_size = {
        n: [count_features(words, n) for words in tokens.values()]
        for n in (0, 5, 4, 3, 2, 1)
    }

    def score_word(word):
        for ngram_size, by_language in counts_by_size.items():
            if known := [
                f
                for f in features(word, ngram_size)
                if any(f in counts for counts in by_language)
            ]:
                unseen_freq = 0.1 / max(counts.total() for counts in by_language)
                freqs = np.array(
                    [
                        [counts[f] / counts.total() or unseen_freq for f in known]
                        for counts in by_language
                    ]
                )
                return ngram_size, np.log(freqs / unseen_freq).mean(axis=1)
        return None, np.zeros(3)

    return score_word


def test_word_scores_match_reference_backoff(model, plain_scores):
    words = [
        "ka",
        "quibu",
        "kalokalokaloka",
        "xkalox",
        "xtenx",
        "xzéx",
        "xдx",
        "xxx",
        *TextGenerator(9).words(200),
    ]
    ngram_sizes, expected = zip(*map(plain_scores, words))
    assert set(ngram_sizes) == {0, 5, 4, 3, 2, 1, None} and model.languages == (
        "aa",
        "bb",
        "cc",
    )
    np.testing.assert_allclose(
        model.score_words(pa.array(words)).T, expected, rtol=1e-5
    )


def test_predictions_match_sum_of_reference_word_scores(spark, model, plain_scores):
    def reference_prediction(text):
        scores = np.array(
            [plain_scores(word)[1] for word in text.lower().replace("!", " ").split()]
        )
        if not len(scores):
            return "und", 0
        odds = np.exp(scores.sum(axis=0) / len(scores) ** 0.5)
        return list(SYLLABLES)[odds.argmax()], pytest.approx(
            scores.any(axis=1).mean() * odds.max() / odds.sum(), 1e-4
        )

    texts = generate_random_strings(
        2, [*" ".join(SYLLABLES.values()).split(), "KA", "x", "!", *[" "] * 8], 400, 14
    )
    actual = collect_by_doc_id(
        language.identify_language(create_documents_df(spark, texts), model),
        "lang_pred",
        "score",
    )
    assert actual == list(map(reference_prediction, texts))


def test_identifies_and_retains_300_languages(spark):
    alphabets = [
        " ".join(chr(0x4E00 + 3 * i + offset) for offset in range(5))
        for i in range(300)
    ]
    generators = [
        TextGenerator(seed, letters, words=40) for seed, letters in enumerate(alphabets)
    ]
    docs = table(
        spark,
        SCHEMA,
        [
            (i, f"l{i % 300}", generators[i % 300].text(20 + i % 300))
            for i in range(600)
        ],
    )
    large_model = language.train(docs)
    assert (
        len(large_model.languages) == 300
        and language.identify_language(docs, large_model)
        .filter("lang != lang_pred")
        .count()
        == 0
    )
    assert language.filter_identified(docs, large_model).count() == 600


def test_out_of_vocabulary_texts_are_identified_by_ngrams(spark, model):
    texts = [
        " ".join("".join(TextGenerator(seed, syllables).words(5)) for seed in range(3))
        for syllables in SYLLABLES.values()
    ]
    texts.append(texts[2].upper() * 20_000)
    actual = collect_by_doc_id(
        language.identify_language(create_documents_df(spark, texts), model),
        "lang_pred",
        "score",
    )
    assert [lang for lang, _ in actual] == ["aa", "bb", "cc", "cc"] and all(
        0.9 < score <= 1 for _, score in actual
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    rows = [(None, "mine", "mi ten ru sha"), *[(1, None, "да не")] * 2]
    rows += [(2, "", None), (3, "", ""), (4, "", "1 + \u0301"), (5, "", "漢字")]
    docs = table(spark, "doc_id long, score string, text string", rows).withColumn(
        "row", lit(1)
    )
    actual = collect_by_doc_id(
        language.identify_language(docs, model), "lang_pred", "score"
    )
    assert [lang for lang, _ in actual[:3]] == ["aa", "cc", "cc"] and actual[3:] == [
        *[("und", 0)] * 3,
        ("aa", 0),
    ]
    filtered_df = language.filter_identified(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and collect_by_doc_id(filtered_df, "doc_id", "score", "text") == rows[:3]
    )
    assert language.identify_language(docs.limit(0), model).count() == 0


def test_ties_are_broken_alphabetically(spark):
    docs = table(spark, SCHEMA, [(1, "zz", "same words"), (2, "yy", "same words")])
    assert (
        collect_by_doc_id(
            language.identify_language(docs, language.train(docs)), "lang_pred", "score"
        )
        == [("yy", 0.5)] * 2
    )


def test_model_without_labels_predicts_undetermined_and_filters_nothing(spark):
    docs = table(spark, SCHEMA, [(1, None, "some words")])
    empty_model = language.train(docs)
    assert collect_by_doc_id(
        language.identify_language(docs, empty_model), "lang_pred", "score"
    ) == [("und", 0)]
    assert language.filter_identified(docs, empty_model).count() == 1


def test_only_sampling_limits_vocabulary_and_oversized_model_raises(
    spark, model, training_rows
):
    docs = table(spark, SCHEMA, training_rows)
    assert len(model.frequencies[0].features) == len(
        {word for *_, text in training_rows for word in text.split()}
    )
    small_model = language.train(docs, sample_bytes=4000)
    assert (
        0
        < len(small_model.frequencies[0].features)
        < len(model.frequencies[0].features)
    )
    assert (
        language.identify_language(docs, small_model)
        .filter("lang != lang_pred")
        .count()
        == 0
    )
    with pytest.raises(ValueError, match="lower sample_bytes"):
        language.train(docs, max_model_bytes=900)


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    labels = collect_by_doc_id(queries.read_table(spark, sample_dir), "doc_id", "lang")
    actual = collect_by_doc_id(
        queries.language_predictions(spark, sample_dir), "held_out", "lang_pred"
    )
    assert [held_out for held_out, _ in actual] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _ in labels
    ]
    assert (
        np.mean(
            [
                lang == predicted
                for (_, lang), (held_out, predicted) in zip(labels, actual)
                if held_out
            ]
        )
        >= 0.98
    )
