"""Incremental secret scanning across every version of every file.

A text is identified by its SHA-256 (*blob*), and a rule by a digest of its definition (*version*). A ledger records
which rule versions have been run on each blob and what they found. A scan runs only the pairs missing from the ledger,
then joins the findings back to every path and revision that contains the blob. Duplicate and unchanged files are only
hashed, and adding or editing a rule runs only that rule. :func:`mask_secrets` redacts findings without rerunning the
patterns.

Only built-in Spark functions are used. The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    decode,
    element_at,
    encode,
    flatten,
    inline,
    lit,
    lower,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from wattloom.functions.arrays import let
from wattloom.llm.columns import sanitised_text
from wattloom.operators import joins
from wattloom.session import discard, stage
from wattloom.sources import folders

# A value assigned to a sensitive name, a credential in a known format, and a long hex string.
SECRET_TYPES = ("assign", "access", "hex")

_LEDGER_ENTRY_TYPE = "struct<blob: binary, rules: array<string>, findings: array<struct<rule: string, start: int, end: int>>>"


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting secrets.

    Candidates are the leftmost non-overlapping matches of ``pattern``. A candidate whose capture ``group`` has fewer
    than ``min_length`` characters is dropped, and its text is not rescanned. The pattern uses Java regex syntax and
    must not match the empty string.
    """

    name: str
    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule name plus a digest of the fields that affect matching, so editing them changes the version."""
        definition = json.dumps([self.pattern, self.group, self.min_length])
        return f"{self.name}@{sha256(definition.encode()).hexdigest()[:16]}"


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule("assignment", "assign", _ASSIGNMENT_PATTERN, group=2, min_length=8),
    Rule("access_key_id", "access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex_run", "hex", "[0-9a-f]{32,}"),
)

# Adds the documented formats for URL passwords, PEM private keys, JSON Web Tokens and GitHub tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "url_password",
        "assign",
        r"://[^\s/:@]++:([^\s/?#@$<{]++)@",
        group=1,
        min_length=8,
    ),
    Rule(
        "private_key",
        "access",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]{32,}+-----END \1-----",
    ),
    Rule(
        "web_token", "access", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"
    ),
    Rule("github_token", "access", "gh[pousr]_[A-Za-z0-9]{36,}"),
)


@dataclass(frozen=True)
class ScanResult:
    """The result of :meth:`Ledger.scan`.

    Attributes:
        findings: The keys, hex-encoded ``blob`` and ``secrets`` of each input row.
        blobs: Number of distinct texts.
        scanned_blobs: Number of distinct texts that had to be scanned by at least one rule.
        scanned_pairs: Number of (text, rule) pairs evaluated.
    """

    findings: DataFrame
    blobs: int
    scanned_blobs: int
    scanned_pairs: int


def _blob_hash() -> Column:
    return unhex(sha2(sanitised_text(), 256)).alias("blob")


def _extract_candidates(rule: Rule) -> Column:
    """Return a rule's matches in ``text``, each with the ``gap`` since the previous one, or null if not ``due``."""
    text, pattern = col("text"), lit(rule.pattern)

    def to_candidate(part: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            F.length(part.gap).alias("gap"),
            F.length(part.match).alias("length"),
            (F.length(part.secret) >= rule.min_length).alias("valid"),
        )

    def build_candidates(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        secrets = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        parts = arrays_zip(gaps, matches, secrets).cast(
            "array<struct<gap: string, match: string, secret: string>>"
        )
        return when(size(matches) > 0, transform(parts, to_candidate))

    return when(
        array_contains("due", rule.version),
        let(regexp_extract_all(text, pattern, 0), build_candidates),
    )


def _build_ledger_entries(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build a ledger entry for each ``blob`` by scanning its ``text`` with the rule versions in ``due``.

    Spark's regex functions return matches without offsets. A running sum of gap and match lengths recovers them in
    linear time regardless of the match count, and reuses the blobs' existing partitioning.
    """
    candidates = flatten(array_compact(array(*map(_extract_candidates, rules))))
    exploded = blobs.select("blob", "due", posexplode_outer(candidates)).select(
        "blob", "due", "pos", "col.*"
    )
    running_window = (
        Window.partitionBy("blob", "rule")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = exploded.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window).cast("int")
    )
    finding = when(
        col("valid"), struct("rule", (col("end") - col("length")).alias("start"), "end")
    )
    return spans.groupBy("blob").agg(
        any_value("due").alias("rules"), collect_list(finding).alias("findings")
    )


class Ledger:
    """An append-only Parquet table at ``path`` that records completed scans and their findings.

    Each row stores both the rules run on a blob and their findings. An interrupted scan therefore leaves the ledger
    consistent, and concurrent scans are safe: at worst they write duplicate entries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def entries(self) -> DataFrame:
        """Read the ledger: each ``blob``, the versions of the ``rules`` one scan ran on it, and their ``findings``."""
        empty_df = (
            self.spark.range(0)
            .select(lit(None).cast(_LEDGER_ENTRY_TYPE).alias("entry"))
            .select("entry.*")
            .limit(0)
        )
        if not folders.exists(self.spark, self.path):
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def scan(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> ScanResult:
        """Find secrets in the ``text`` of every row. Rows are identified by ``keys``, such as a path and a revision.

        Each secret has its ``rule``, its ``kind``, and the ``start`` and ``end`` of the full match as zero-based,
        end-exclusive code point offsets. Secrets are sorted by start, then by position in ``rules``, and may overlap.
        Findings from other rules, or from earlier versions of these rules, are not reported.

        Texts are never truncated. Null text is treated as empty and has no secrets. Each input row produces one output
        row, even with null or duplicate keys, and empty input produces none. Non-key columns are ignored; a key named
        ``blob`` or ``secrets`` is overwritten by the result column.
        """
        if len({rule.name for rule in rules}) != len(rules) or not rules:
            raise ValueError(
                "a scan needs at least one rule, and no two may have the same name"
            )
        blob_refs = stage(docs.select(struct(*keys).alias("key"), _blob_hash()))
        blobs = stage(self._with_due_rules(blob_refs.select("blob").distinct(), rules))
        num_due = size("due")
        num_blobs, num_pending, num_pairs = blobs.agg(
            count("*"), count_if(num_due > 0), F.sum(num_due)
        ).first()
        if num_pending:
            pending = blobs.filter(num_due > 0)
            texts = docs.select(_blob_hash(), sanitised_text().alias("text"))
            if num_pending < num_blobs:
                texts = joins.prefilter(texts, pending, ["blob"], num_pending)
            # Partial aggregation deduplicates before the shuffle, so a blob with many paths does not cause skew.
            unique_texts = (
                texts.groupBy("blob")
                .agg(any_value("text").alias("text"))
                .join(pending, "blob")
            )
            _build_ledger_entries(unique_texts, rules).write.parquet(
                f"{self.path}/scan-{uuid.uuid4().hex}"
            )
        discard(blobs)
        return ScanResult(
            self._findings(blob_refs, rules), num_blobs, num_pending, num_pairs or 0
        )

    def _with_due_rules(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        completed = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("done"))
        )
        due_rules = array_except(
            lit([rule.version for rule in rules]), coalesce("done", array())
        )
        return blobs.join(completed, "blob", "left").select(
            "blob", due_rules.alias("due")
        )

    def _findings(self, blob_refs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        def get_rule_attr(attribute: str, finding: Column) -> Column:
            return element_at(
                lit([getattr(rule, attribute) for rule in rules]), finding.number
            )

        def enrich_finding(finding: Column) -> Column:
            rule = get_rule_attr("name", finding).alias("rule")
            kind = get_rule_attr("kind", finding).alias("kind")
            return struct(
                rule, kind, finding.start.alias("start"), finding.end.alias("end")
            )

        blob_findings = (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn(
                "number",
                array_position(lit([rule.version for rule in rules]), col("rule")).cast(
                    "int"
                ),
            )
            .filter("number > 0")
            .groupBy("blob")
            .agg(
                sort_array(collect_set(struct("start", "number", "end"))).alias("found")
            )
        )
        indexed_refs = blob_refs.withColumn("place", col("_metadata.row_index"))
        joined = joins.salted_lookup(indexed_refs, blob_findings, "blob", "place")
        secrets = coalesce(transform("found", enrich_finding), array())
        row = (
            col("key")
            .withField("blob", lower(F.hex("blob")))
            .withField("secrets", secrets)
        )
        return joined.select(row.alias("row")).select("row.*")


def _get_unmasked_ranges(findings: DataFrame) -> DataFrame:
    """For each ``blob`` with secrets, return the ranges ``before`` them and the trailing text's offset (``rest``)."""
    blob_secrets = (
        findings.filter(size("secrets") > 0)
        .groupBy("blob")
        .agg(any_value("secrets").alias("secrets"))
    )
    preceding_window = (
        Window.partitionBy("blob")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = coalesce(F.max("end").over(preceding_window), lit(0))
    spans = blob_secrets.select("blob", inline("secrets")).withColumn(
        "first", gap_start
    )
    length = col("start") - col("first")
    gaps = sort_array(
        collect_list(when(length >= 0, struct("first", length.alias("length"))))
    )
    unmasked_ranges = spans.groupBy("blob").agg(
        gaps.alias("before"), F.max("end").alias("rest")
    )
    return unmasked_ranges.withColumn("blob", unhex("blob"))


def _mask_text(text: Column, mask: str) -> Column:
    """Concatenate the ranges ``before`` the secrets and the trailing text from ``rest``, separated by ``mask``.

    Spark locates a code point by scanning from the start of the string, which is quadratic with many secrets. In UTF-32
    its byte offset is four times its index. Each slice is decoded with a dash prefix to preserve a leading U+FEFF.
    """

    def decode_slice(data: Column) -> Column:
        return substr(
            decode(concat(encode(lit("-"), "UTF-32"), data), "UTF-32"), lit(2)
        )

    def join_with_mask(utf32: Column) -> Column:
        parts = transform(
            "before",
            lambda gap: decode_slice(substr(utf32, 4 * gap.first + 1, 4 * gap.length)),
        )
        return array_join(
            array_append(parts, decode_slice(substr(utf32, 4 * col("rest") + 1))), mask
        )

    return let(encode(text, "UTF-32"), join_with_mask)


def mask_secrets(
    docs: DataFrame, scan: ScanResult, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace every secret in the ``text`` of ``docs``, the input to ``scan``, with ``mask``.

    The full match is replaced, including the name the secret is assigned to. Overlapping secrets share one mask. Texts
    without secrets, including null and empty ones, are unchanged, as are all other columns regardless of their names.
    Masking is linear in the text length. All rows are preserved, including duplicates, and empty input returns an empty
    result.

    Only the texts with secrets are shuffled, unless there are too many to broadcast their hashes.
    """
    keys = [name for name in scan.findings.columns if name not in ("blob", "secrets")]
    rows = docs.select(
        struct("*").alias("row"), _blob_hash(), xxhash64(lit(0), *keys).alias("place")
    )
    unmasked_ranges = stage(_get_unmasked_ranges(scan.findings))
    clean = docs.limit(0)
    # A blob hash is four times the size of the keys that the broadcast limit assumes.
    if 4 * unmasked_ranges.count() <= joins.MAX_BROADCAST_KEYS:
        blobs_with_secrets = broadcast(unmasked_ranges.select("blob"))
        clean = rows.join(blobs_with_secrets, "blob", "left_anti").select("row.*")
        rows = stage(rows.join(blobs_with_secrets, "blob", "left_semi"))
    row = col("row")
    masked = row.withField("text", _mask_text(make_valid_utf8(row.text), mask))
    output_row = when(col("rest").isNull(), row).otherwise(masked)
    return clean.union(
        joins.salted_lookup(rows, unmasked_ranges, "blob", "place").select(
            inline(array(output_row))
        )
    )
