"""Tests for HyperMinHash estimates and for near-duplicate clusters against an all-pairs reference."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    collect_by_doc_id,
    table,
)
from wattloom.llm import hyperminhash, near_duplicates, queries, ragged, shingles
from wattloom.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    remove_near_duplicates,
)
from wattloom.operators import joins


def reference_near_duplicates(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (len(shingle_set), root, root == doc_id)
        for doc_id, (shingle_set, root) in enumerate(zip(shingle_sets, component_ids))
    ]


def build_sketches(sets):
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    return hyperminhash.sketch(
        ragged.splitmix64(np.concatenate(sets)), set_indices, len(sets)
    )


def overlapping_sketches(size, shift, trials=400):
    starts = np.arange(trials) * 10**7
    return [
        build_sketches([np.arange(start, start + size) + offset for start in starts])
        for offset in (0, shift)
    ]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    hash_with_three_leading_zeros = 0b0001_1010000000_1 << 49
    registers = hyperminhash.sketch(
        np.array([hash_with_three_leading_zeros + 7, 2**63 + 7, 2**63 + 9], np.uint64),
        np.zeros(3, int),
        1,
    )
    nonzero_registers = {
        bucket: value for bucket, value in enumerate(registers[0]) if value
    }
    assert nonzero_registers == {7: 4 << 10 | 0b1010000000, 9: 1 << 10}
    assert (
        hyperminhash.from_binary(hyperminhash.to_binary(registers)) == registers
    ).all()


@pytest.mark.parametrize("size", [9, 180, 9000])
def test_estimates_are_unbiased_and_banding_finds_pairs_at_the_threshold(size):
    left, right = overlapping_sketches(size, size // 9)
    estimates, buckets = hyperminhash.jaccard(
        left, right, *np.full((2, len(left)), size)
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert (np.abs(estimates - 0.8) < 4.5 * np.sqrt(0.16 / buckets)).all()
    width = SimilarityConfig().band_width
    band_matches = hyperminhash.band_keys(left, width) == hyperminhash.band_keys(
        right, width
    )
    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        0.8**width, abs=0.02
    )


def test_expected_collisions_match_observed_rate_for_disjoint_sets():
    left, right = overlapping_sketches(3000, 3000, trials=3000)
    expected = hyperminhash.expected_collisions(np.array([3000]), np.array([3000]))[0]
    assert (left == right).sum(axis=1).mean() == pytest.approx(expected, rel=0.25)


@pytest.mark.parametrize(("size", "small_cluster"), [(2, True), (5, False)])
def test_clusters_match_all_pairs_reference(spark, monkeypatch, size, small_cluster):
    if small_cluster:
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    generator = TextGenerator(size)
    original = generator.text(150)
    passage = generator.text(60)
    long_text = generator.text(40_000)
    texts = [
        generator.edited(original, generator.random.uniform(0.04, 0.24) / size)
        for _ in range(300)
    ]
    texts += [texts[0]] * 150 + [f"{passage} {generator.text(15)}" for _ in range(100)]
    edit_chain = [generator.text(120)]
    for _ in range(30):
        edit_chain.append(generator.edited(edit_chain[-1], 0.07 / size))
    texts += (
        edit_chain
        + EDGE_CASE_TEXTS * 2
        + [
            long_text,
            generator.edited(long_text, 0.01),
            "X",
            "x  ",
            "a b",
            "A\nb",
            "b a",
            "É",
            "é",
        ]
    )
    generator.random.shuffle(texts)
    result = find_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(shingle_words=size)
    )
    assert collect_by_doc_id(
        result, "n_shingles", "component_id", "kept"
    ) == reference_near_duplicates(texts, size)


def test_templated_pages_scale_linearly_without_missing_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    replication_factors = []
    remaining_tiles = near_duplicates._remaining_tiles

    def spy_remaining_tiles(members):
        tiles = remaining_tiles(members)
        replication_factors.append(tiles.count() / members.count())
        return tiles

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    generator = TextGenerator(3)
    template = generator.text(164)
    texts = [
        f"{template} {generator.text(generator.random.randint(25, 60))}"
        for _ in range(1200)
    ]
    texts += [f"{texts[600]} again", f"{template} {generator.text(14)}"]
    actual = collect_by_doc_id(
        find_near_duplicates(create_documents_df(spark, texts)),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert (
        actual == reference_near_duplicates(texts, 5)
        and 20 < sum(not kept for _, _, kept in actual) < 200
    )
    assert replication_factors[0] < 15


@pytest.mark.parametrize("near_copies", [0, 1])
def test_large_templated_corpus_needs_few_tiles_with_bigram_shingles(
    spark, monkeypatch, near_copies
):
    tile_row_counts = []
    remaining_tiles = near_duplicates._remaining_tiles

    def spy_remaining_tiles(members):
        tile_row_counts.append(remaining_tiles(members).count())
        return remaining_tiles(members)

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    generator = TextGenerator(3)
    template = generator.text(164)
    pages = [
        f"{template} {generator.text(45)}" for _ in range(6000 // (1 + near_copies))
    ]
    texts = pages + [f"{page} again" for page in pages] * near_copies
    actual = collect_by_doc_id(
        find_near_duplicates(
            create_documents_df(spark, texts), SimilarityConfig(shingle_words=2)
        ),
        "component_id",
    )
    assert actual == list(range(len(pages))) * (1 + near_copies)
    assert tile_row_counts[0] < len(texts) / 10


@pytest.mark.parametrize("size", [1, 2])
def test_finds_all_matches_among_short_texts_near_threshold(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 2**14)
    generator = TextGenerator(4)
    template = generator.vocabulary[:22]
    texts = [
        " ".join(template[generator.random.randrange(4) :] + generator.words(4 + i % 5))
        for i in range(700)
    ]
    result = find_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(shingle_words=size)
    )
    assert collect_by_doc_id(
        result, "n_shingles", "component_id", "kept"
    ) == reference_near_duplicates(texts, size)


def test_parity_bounds_never_exceed_symmetric_difference():
    generator = TextGenerator(5)
    texts = [
        generator.edited(text, edit_rate)
        for text in map(generator.text, (5, 200, 9000))
        for edit_rate in (0, 0.01, 0.1, 1)
    ]
    shingle_sets = [set(zip(text.split(), text.split()[1:])) for text in texts]
    left, right = np.array(list(combinations(range(len(texts)), 2))).T
    bounds = shingles.difference_lower_bounds(
        shingles.parities(SimilarityConfig(2), pa.array(texts)), left, right
    )
    exact = np.array(
        [len(shingle_sets[i] ^ shingle_sets[j]) for i, j in zip(left, right)]
    )
    assert (bounds <= exact).all() and (bounds >= 0.85 * exact)[exact < 100].all()


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    rows = [
        (1, "a b c d e f", "four of five shingles"),
        (2, "a b c d e", None),
        (3, "a b c d", "three of four"),
        (4, "p q r", "first"),
        (4, "p q r", "second"),
        (4, "short", "fewer shingles"),
        (5, "p q r", None),
        (None, "p q r", "no id"),
        (None, "p q r", "no id"),
        (6, None, None),
    ]
    docs = table(spark, "doc_id long, text string, kept string", rows).withColumn(
        "digest", lit(0)
    )
    bigram_config = SimilarityConfig(shingle_words=2)
    assert collect_by_doc_id(
        find_near_duplicates(docs, bigram_config),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    ) == [
        (None, 2, None, True),
        (1, 5, 1, True),
        (2, 4, 1, False),
        (3, 3, 3, True),
        (4, 2, 4, True),
        (5, 2, 4, False),
        (6, 0, 6, True),
    ]
    reordered_df = docs.select("kept", "digest", "text", "doc_id")
    deduplicated_df = remove_near_duplicates(reordered_df, bigram_config)
    assert deduplicated_df.columns == reordered_df.columns
    assert collect_by_doc_id(deduplicated_df, "doc_id", "text", "kept") == [
        rows[7],
        rows[8],
        rows[0],
        rows[2],
        rows[3],
        rows[9],
    ]


def test_empty_table_has_no_clusters(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_all_pairs_reference(spark, sample_dir):
    ids, texts = zip(
        *collect_by_doc_id(queries.read_table(spark, sample_dir), "doc_id", "text")
    )
    expected = [
        (n_shingles, ids[root], kept)
        for n_shingles, root, kept in reference_near_duplicates(texts, 2)
    ]
    assert (
        collect_by_doc_id(
            queries.near_duplicate_classes(spark, sample_dir),
            "n_shingles",
            "component_id",
            "kept",
        )
        == expected
    )
