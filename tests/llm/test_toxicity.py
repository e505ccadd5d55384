"""Test segment search against brute force and toxicity scoring on held-out documents. The insults are synthetic."""

import math
from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod, size, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    collect_by_doc_id,
    table,
)
from wattloom import session
from wattloom.llm import queries, toxicity
from wattloom.llm.segments import find_maximal_segments

INSULTS = ["grobnik", "grobniks", "grobnikish", "grobnikly", "fwomp", "zyxxer"]


def find_max_scoring_segments(scores, start, stop):
    spans = [
        (left, right)
        for left in range(start, stop)
        for right in range(left + 1, stop + 1)
    ]
    best = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=None,
    )
    if best is None or sum(scores[slice(*best)]) <= 0:
        return []
    before = find_max_scoring_segments(scores, start, best[0])
    after = find_max_scoring_segments(scores, best[1], stop)
    return [*before, (*best, sum(scores[slice(*best)])), *after]


def train_reference_lexicon(examples):
    """Train a reference lexicon on (text, label) pairs and return a function that scores any word."""
    counts = defaultdict(lambda: np.zeros(2))
    children = defaultdict(set)
    for text, label in examples:
        for word in set(text.split()):
            path = (word[:4], word[:6], word)
            for depth in range(4):
                counts[path[:depth]] += label, 1
                children[path[:depth]].add(path[: depth + 1])
    base_rate = (counts[()][0] + 1) / (counts[()][1] + 2)

    def smooth_rate(node_counts, prior):
        return (node_counts[0] + 5 * prior) / (node_counts[1] + 5)

    def estimate_prior(path):
        if len(path) == 1:
            return base_rate
        top_counts = max(
            (tuple(counts[child]) for child in children[path[:-1]]), default=(0, 0)
        )
        return smooth_rate(
            counts[path[:-1]]
            - top_counts
            - counts[path] * (tuple(counts[path]) != top_counts),
            estimate_prior(path[:-1]),
        )

    def get_count_and_rate(word):
        path = (word[:4], word[:6], word)
        return counts[path][1], smooth_rate(counts[path], estimate_prior(path))

    @cache
    def score_word(word):
        doc_count, rate = get_count_and_rate(word)
        stem_stats = (
            get_count_and_rate(word[:-suffix_len])
            for suffix_len in (1, 2, 3)
            if len(word) - suffix_len >= 5 and not doc_count
        )
        rate = next(
            (
                stem_rate
                for stem_count, stem_rate in stem_stats
                if stem_count and stem_rate >= 0.7
            ),
            rate,
        )
        return max(
            min(math.log(rate / (1 - rate) * (1 - base_rate) / base_rate) - 1.25, 6),
            -1 / 32,
        )

    return score_word


def create_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def writer():
    return TextGenerator(1)


@pytest.fixture(scope="module")
def model(spark, writer):
    texts = []
    for doc_id in range(600):
        words = writer.words(150) + writer.random.choices(
            INSULTS, k=3 * (doc_id % 8 == 0)
        )
        texts.append(" ".join(writer.random.sample(words, len(words))))
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(601)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    return toxicity.train(
        create_documents_df(spark, [*texts, None]), create_labels_df(spark, labels)
    )


def test_maximal_segments_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        scores = rng.integers(-4, 4, rng.integers(0, 16))
        actual = [
            (segment.start, segment.stop, segment.score)
            for segment in find_maximal_segments(scores)
        ]
        assert actual == find_max_scoring_segments(scores.tolist(), 0, len(scores))


def test_segment_search_is_linear_when_no_segments_merge():
    assert len(find_maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


def test_finds_all_passages_with_exact_spans(spark, model, writer):
    first = "GROBNIK, you fwomp"
    second = f"zyxxer {writer.text(10)} grobniks"
    text = f"Süß 😀 {writer.text(20_000)} {first}! {writer.text(20_000)} {second} {writer.text(100)}"
    [(score, passages)] = collect_by_doc_id(
        toxicity.score_documents(create_documents_df(spark, [text]), model),
        "score",
        "passages",
    )
    assert [text[passage["start"] : passage["end"]] for passage in passages] == [
        first,
        second,
    ]
    assert score > 0.9 and all(0 <= passage["p_value"] <= 0.01 for passage in passages)


def test_flags_unseen_inflections_but_not_clean_text_of_any_length(
    spark, model, writer
):
    texts = [f"{writer.text(70)} grobnikest {writer.text(70)} grobnikdom"]
    texts += [writer.text(10**exponent) for exponent in range(1, 6)]
    scores = collect_by_doc_id(
        toxicity.score_documents(create_documents_df(spark, texts), model), "score"
    )
    assert scores[0] > 0.9 and max(scores[1:]) < 0.3


def test_does_not_flag_words_that_only_share_a_prefix_with_an_insult(
    spark, model, writer
):
    words = ["grobelaar", "fwompelaar", "zyxxerhausen", "fwomps", "zyxxering"]
    texts = [
        f"{writer.text(70)} {word} {writer.text(5)} {word} {word}" for word in words
    ]
    scores = collect_by_doc_id(
        toxicity.score_documents(create_documents_df(spark, texts), model), "score"
    )
    assert max(scores[:3]) < 0.3 and min(scores[3:]) > 0.9


def test_scores_match_reference_lexicon_and_calibration(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    writer = TextGenerator(2, words=300)
    texts = [
        " ".join(writer.words(14) + writer.random.choices(INSULTS, k=(n % 6 == 0) * 2))
        for n in range(240)
    ]
    labels = [int(n % 6 == 0 or n % 50 == 1) for n in range(240)]
    docs_df = create_documents_df(spark, texts)
    model = toxicity.train(docs_df, create_labels_df(spark, enumerate(labels)))
    assert not list(tmp_path.iterdir())

    def score_segments(score_word, text):
        return [
            total
            for *_, total in find_max_scoring_segments(
                list(map(score_word, text.split())), 0, len(text.split())
            )
        ]

    folds = collect_by_doc_id(
        docs_df.withColumn("fold", pmod(xxhash64("text"), 5)), "fold"
    )
    lexicons = [
        train_reference_lexicon(
            row[:2] for row in zip(texts, labels, folds) if row[2] != held_out_fold
        )
        for held_out_fold in range(6)
    ]
    held_out_scores = [
        score_segments(lexicons[fold], text) for text, fold in zip(texts, folds)
    ]
    background_scores = [
        total
        for scores, label in zip(held_out_scores, labels)
        if not label
        for total in scores
    ]
    segment_rate, decay = (
        (len(background_scores) + 1) / denominator
        for denominator in (14 * labels.count(0) + 1000, sum(background_scores) + 1)
    )

    def compute_evidence(scores, text):
        return math.log1p(
            sum(
                max(decay * total - math.log(segment_rate * len(text.split())), 0)
                for total in scores
            )
        )

    samples = [
        (round(50 * compute_evidence(*pair)) / 50, label)
        for *pair, label in zip(held_out_scores, texts, labels)
    ]
    evidence, targets = np.array([*samples, (1.0, 0), (2.5, 1)]).T
    param_grid = [
        (midpoint, slope)
        for slope in np.geomspace(0.5, 16, 26)
        for midpoint in np.linspace(0, 6, 121)
    ]
    midpoint, slope = min(
        param_grid,
        key=lambda p: np.logaddexp(
            0, p[1] * (p[0] - evidence) * (2 * targets - 1)
        ).sum(),
    )

    unseen_texts = [
        f"{writer.text(9)} {extra}"
        for extra in [*INSULTS, "fwomps", "grobnikest", "grobelaar", *[""] * 150]
    ]
    expected = [
        1
        / (
            1
            + math.exp(
                slope
                * (midpoint - compute_evidence(score_segments(lexicons[5], text), text))
            )
        )
        for text in unseen_texts
    ]
    assert collect_by_doc_id(
        toxicity.score_documents(create_documents_df(spark, unseen_texts), model),
        "score",
    ) == pytest.approx(expected, 1e-3)


def test_large_vocabulary_keeps_rare_and_long_insults_or_raises_above_broadcast_limit(
    spark,
):
    rng, long_word = Random(3), "q" * 70
    filler = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(250_000)]
    texts = [
        " ".join(filler[n::500]) + f" {long_word}{'bad zyxxer' if n < 6 else 'good'}"
        for n in range(500)
    ]
    docs_df = create_documents_df(spark, texts)
    labels_df = create_labels_df(spark, [(n, int(n < 20)) for n in range(500)])
    words = pa.array(["zyxxer", f"{long_word}bad", f"{long_word}good"])
    assert (
        toxicity.train(docs_df, labels_df).lexicon.score_words(words)[:, -1] > 1
    ).tolist() == [True, True, False]
    with pytest.raises(ValueError, match="lower max_docs"):
        toxicity.train(docs_df, labels_df, max_model_bytes=1000)


def test_p_values_are_calibrated_on_unseen_clean_text(spark, model, writer):
    docs_df = create_documents_df(spark, [writer.text(400) for _ in range(1000)])
    scored_df = toxicity.score_documents(docs_df, model, significance=0.05)
    assert scored_df.filter(size("passages") > 0).count() <= 100


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark, model):
    rows = [
        (None, "fwomp grobnik"),
        (None, "fwomp grobnik"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs_df = table(spark, "doc_id long, text string", rows).withColumns(
        {"score": lit("x"), "passages": lit(1)}
    )
    first, second, *others = collect_by_doc_id(
        toxicity.score_documents(docs_df, model), "score"
    )
    assert first == second > 0.9 and len(set(others)) == 1 and 0 <= others[0] < 0.05
    assert toxicity.score_documents(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    docs_df = create_documents_df(spark, ["fwomp grobnik", "kind words"])
    scored_df = toxicity.score_documents(
        docs_df, toxicity.train(docs_df, create_labels_df(spark, labels))
    )
    assert all(
        score < 0.05 and not passages
        for score, passages in collect_by_doc_id(scored_df, "score", "passages")
    )


def test_query_is_accurate_on_held_out_labels(spark, fleet_dir):
    scored_df = queries.toxicity_scores(spark, fleet_dir).filter("held_out")
    rows = collect_by_doc_id(
        scored_df.join(queries.read_table(spark, fleet_dir, "labels"), "doc_id"),
        "predicted",
        "toxic",
    )
    predicted, labels = np.array(rows).T
    assert predicted[labels == 1].mean() >= 0.9 and labels[predicted == 1].mean() >= 0.9
