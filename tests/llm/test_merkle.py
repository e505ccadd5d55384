"""Tests for the Merkle manifest against reference trees built level by level in memory."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, table
from wattloom.llm import merkle, queries
from wattloom.llm.merkle import (
    EMPTY_ROOT,
    Manifest,
    compute_root_from_proof,
    write_manifest,
)
from wattloom.llm.veb import TreeLayout

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
FIELDS = queries.MANIFEST_FIELDS


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes, fanout):
    """Return the Merkle root of ``nodes`` and each node's proof as a list of (left, right) sibling hashes."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for position, proof in enumerate(proofs):
            group_index, offset = divmod(position // span, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, span = [digest(*siblings) for siblings in groups], span * fanout
    return nodes[0], proofs


def reference_manifest(rows, fanout=8):
    """Return the root hash and a (row, leaf, subroot, proof) tuple for each row."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    trees = [
        build_reference_tree(list(map(leaf_of, group)), fanout) for group in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return root, [
        (row, leaf_of(row), subroot, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def expected_report(rows, transform_row):
    """Return the expected ``queries.verified_documents`` output for a copy made by applying ``transform_row``."""
    root, proofs = reference_manifest(rows)
    report = []
    for row, leaf, subroot, proof in proofs:
        computed_root = leaf_of(transform_row(row))
        for left, right in proof:
            computed_root = digest(left, computed_root, right)
        report.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                digest(*map("".join, proof)),
                computed_root,
                computed_root == root,
            )
        )
    return sorted(report)


def assert_matches_reference(manifest, rows, fanout=8):
    root, proofs = reference_manifest(rows, fanout)
    actual = [
        (row.leaf, row.subroot, list(map(tuple, row.proof)))
        for row in manifest.proofs().collect()
    ]
    assert manifest.root == root and sorted(actual) == sorted(
        proof[1:] for proof in proofs
    )


def make_grouped_rows(sizes):
    """Build groups of rows with the given sizes and overlapping ID ranges."""
    return [
        (7 * n - 50, "s", f"g{group}", n, f"Text {n}")
        for group, size in enumerate(sizes)
        for n in range(size)
    ]


@pytest.mark.parametrize(
    ("fanout", "height"), [(2, 0), (2, 1), (2, 3), (2, 6), (3, 4), (8, 4)]
)
def test_addresses_match_recursive_van_emde_boas_layout(fanout, height):
    def reference_layout(level, index, levels):
        if levels == 1:
            return [(level, index)]
        top_levels = levels // 2
        subtrees = range(index * fanout**top_levels, (index + 1) * fanout**top_levels)
        return reference_layout(level, index, top_levels) + [
            node
            for i in subtrees
            for node in reference_layout(level - top_levels, i, levels - top_levels)
        ]

    nodes = reference_layout(height, 0, height + 1)
    addresses = [
        TreeLayout(fanout, height).address(level, np.array([index]))[0]
        for level, index in nodes
    ]
    assert addresses == list(range(len(nodes)))


@pytest.mark.parametrize(
    "block", [TreeLayout(8, 1), TreeLayout(8, 2), TreeLayout(8, 4), TreeLayout(3, 3)]
)
def test_proofs_match_reference_at_fanout_and_block_boundaries(spark, tmp_path, block):
    rows = make_grouped_rows([1, 2, 7, 8, 9, 27, 28, 63, 64, 65, 72, 512, 513, 730])
    manifest = write_manifest(
        table(spark, SCHEMA, rows).repartition(5),
        str(tmp_path / "m"),
        FIELDS,
        "lang",
        block,
    )
    assert_matches_reference(manifest, rows, block.fanout)


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(
    spark, tmp_path
):
    languages = [None, "", "=", "z", "é", "￿", "😀", "Z"]
    rows = [
        (n % 5 or None, None, languages[n % 8], None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 3 + ["x" * 10**7])
    ]
    rows += [
        (1, "-", "z", -1, None),
        (1, None, "z", -1, "-"),
        *[(2, "hot", "z", 3, "the same row")] * 700,
    ]
    colliding_columns = {
        name: lit(1)
        for name in ("tree", "leaf", "position", "part", "place", "proof", "surplus")
    }
    docs = table(spark, SCHEMA, rows).withColumns(colliding_columns)
    manifest = write_manifest(
        docs, str(tmp_path / "m"), FIELDS, "lang", TreeLayout(8, 2)
    )
    assert_matches_reference(manifest, rows)
    assert {row.group for row in manifest.subroots().collect()} == set(languages)
    assert [row.verified for row in manifest.verify(docs).collect()] == [True] * len(
        rows
    )


def test_handles_empty_and_single_row_tables(spark, tmp_path):
    empty_df = table(spark, SCHEMA, [])
    empty_manifest = write_manifest(empty_df, str(tmp_path / "empty"), FIELDS, "lang")
    assert (
        empty_manifest.root == EMPTY_ROOT
        and empty_manifest.verify(empty_df).count() == 0
    )
    [row] = make_grouped_rows([1])
    single_row_manifest = write_manifest(
        table(spark, SCHEMA, [row]), str(tmp_path / "single"), FIELDS, "lang"
    )
    assert (
        single_row_manifest.root == leaf_of(row)
        and single_row_manifest.proofs().first().proof == []
    )
    with pytest.raises(AnalysisException):
        write_manifest(empty_df, str(tmp_path / "single"), FIELDS, "lang")


def test_stored_manifest_detects_changed_deleted_and_added_rows(spark, tmp_path):
    rows = make_grouped_rows([100])
    write_manifest(
        table(spark, SCHEMA, rows),
        str(tmp_path / "m"),
        FIELDS,
        "lang",
        TreeLayout(8, 1),
    )
    manifest = Manifest(spark, str(tmp_path / "m"))
    changed, deleted, duplicated, *unchanged = rows
    modified_df = table(
        spark,
        SCHEMA,
        [
            (*changed[:4], "other"),
            duplicated,
            duplicated,
            *unchanged,
            (5000, "s", "g0", 1, "new"),
        ],
    )

    failed = {
        row.doc_id: row.folded_root is None
        for row in manifest.verify(modified_df).filter("NOT verified").collect()
    }
    assert failed == {changed[0]: False, deleted[0]: True}
    count_deltas = sorted(
        (row.doc_id, row.surplus) for row in manifest.differences(modified_df).collect()
    )
    assert count_deltas == [
        (changed[0], -1),
        (changed[0], 1),
        (deleted[0], -1),
        (duplicated[0], 1),
        (5000, 1),
    ]
    proof_df = manifest.proofs(col("doc_id") == rows[70][0]).select(
        "position", compute_root_from_proof("leaf", "proof")
    )
    assert proof_df.collect() == [(70, manifest.root)]


def test_manifest_diff_compares_only_changed_blocks(spark, tmp_path, monkeypatch):
    old_rows = [*make_grouped_rows([100, 40, 3]), (None, None, None, None, None)]
    new_rows = [
        *old_rows[:20],
        (*old_rows[20][:4], "edited"),
        *old_rows[21:140],
        old_rows[139],
        old_rows[-1],
        (5000, "s", "g9", 0, ""),
    ]
    old_manifest, new_manifest = (
        write_manifest(
            table(spark, SCHEMA, rows),
            str(tmp_path / name),
            FIELDS,
            "lang",
            TreeLayout(8, 1),
        )
        for name, rows in (("old", old_rows), ("new", new_rows))
    )
    compared_counts = []
    net_surplus = merkle._net_surplus
    monkeypatch.setattr(
        merkle,
        "_net_surplus",
        lambda leaves: compared_counts.append(leaves.count()) or net_surplus(leaves),
    )

    count_deltas = Counter(new_rows)
    count_deltas.subtract(old_rows)
    expected = [
        (row[0], leaf_of(row), delta) for row, delta in count_deltas.items() if delta
    ]
    assert sorted(new_manifest.changes_since(old_manifest).collect()) == sorted(
        expected
    )
    assert new_manifest.changes_since(new_manifest).isEmpty()
    edited_block_leaves = 2 * 8
    duplicate_leaves = 1
    deleted_group_leaves = 3
    new_group_leaves = 1
    assert compared_counts == [
        edited_block_leaves
        + duplicate_leaves
        + deleted_group_leaves
        + new_group_leaves,
        0,
    ]

    old_manifest.fields = ["doc_id"]
    with pytest.raises(ValueError, match="cannot be compared"):
        new_manifest.changes_since(old_manifest)


def test_query_matches_reference(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir)
    modified_df = docs.withColumn(
        "n_chars", col("n_chars") + (col("doc_id") % 4 == 0).cast("int")
    )
    expected = expected_report(
        docs.select(*FIELDS).collect(), lambda r: (*r[:3], r[3] + (r[0] % 4 == 0), r[4])
    )
    assert sorted(queries.verified_documents(docs, modified_df).collect()) == expected
