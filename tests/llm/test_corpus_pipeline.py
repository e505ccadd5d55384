"""Per-stage and end-to-end tests for the corpus pipeline. All texts and addresses are synthetic."""

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import TextGenerator, collect_by_doc_id, table
from wattloom import session
from wattloom.session import stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "row",
    "hits",
    "score",
    "lang_pred",
    "kept",
    "digest",
    "n_hit",
    "spans",
    "token_ids",
    "n_tokens",
    "a.b",
)

TEXT_GENERATOR = TextGenerator(1)
ITEM = TEXT_GENERATOR.text(25)
ORIGINAL = TEXT_GENERATOR.text(300)
LETTER = TEXT_GENERATOR.text(60)
TEXTS = {
    **{doc_id: TEXT_GENERATOR.text(100) for doc_id in range(20)},
    20: TEXT_GENERATOR.text(60_000),
    30: None,
    31: "",
    32: "12 34 -- 56",
    40: ORIGINAL,
    41: ORIGINAL,
    42: f"{ORIGINAL.upper()} {TEXT_GENERATOR.text(5)}",
    50: f"{TEXT_GENERATOR.text(50)} {ITEM} {TEXT_GENERATOR.text(50)}",
    60: f"{LETTER} jo [at] example [dot] org, 192.0.2.7",
    None: TEXT_GENERATOR.text(80),
}
MASKED = f"{LETTER} [EMAIL], [IP]"
EXPECTED_DROPPED_IDS = {
    "language_id": {30, 31, 32},
    "near_dedup": {41, 42},
    "decontamination": {50},
    "pii": set(),
    "byte_bpe": set(),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None if doc_id == 1 else "aa", None, -1)
        for doc_id, text in [*TEXTS.items(), (0, TEXTS[0])]
    ]
    docs = table(spark, SCHEMA, rows).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_changes_only_expected_rows_and_preserves_schema(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, expected = docs.dtypes, {
        doc_id: (text, -1) for doc_id, text in TEXTS.items()
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == list(EXPECTED_DROPPED_IDS)
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, data_dir))
        expected = {
            doc_id: values
            for doc_id, values in expected.items()
            if doc_id not in EXPECTED_DROPPED_IDS[name]
        }
        if name == "pii":
            expected[60] = (MASKED, len(MASKED))
        rows = collect_by_doc_id(
            docs, "doc_id", "text", "n_chars", *CONFLICTING_COLUMNS
        )
        assert docs.dtypes == input_dtypes and len(rows) == len(expected) + (
            name == "language_id"
        )
        assert {row[0]: row[1:3] for row in rows} == expected
        assert {value for row in rows for value in row[3:]} == {"mine"}


def test_run_encodes_remaining_documents_and_keeps_one_staged_copy(
    spark, data_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    expected_digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in (TEXTS | {60: MASKED}).items()
        if doc_id not in set().union(*EXPECTED_DROPPED_IDS.values())
    }
    rows = collect_by_doc_id(
        corpus_pipeline.run(spark, data_dir),
        "doc_id",
        "decoded_sha256",
        "n_tokens",
        "token_ids",
    )
    assert {row[0]: row[1] for row in rows} == expected_digests
    assert len(rows) == len(expected_digests) and all(
        n_tokens == len(ids) > 0 for _, _, n_tokens, ids in rows
    )
    assert (
        len(
            {
                file.parent
                for file in tmp_path.glob("*/*.parquet")
                if "text" in pq.read_schema(file).names
            }
        )
        == 1
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, name, apply):
    assert apply(spark, table(spark, SCHEMA, []), data_dir).count() == 0
