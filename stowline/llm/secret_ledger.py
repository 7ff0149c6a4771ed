"""Incremental secret scanning over all versions of all files.

Content is identified by its SHA-256 hash (``blob``). A persisted ledger records which rule versions
have scanned each blob and what they found. A run scans only the (blob, rule version) pairs missing
from the ledger, so duplicates, unchanged files and unchanged rules cost only a hash and a lookup.
Findings are then joined back to every row with that content. The ledger stores offsets, never the secrets.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    unhex,
    when,
)

from stowline.llm.batches import apply_text_udf
from stowline.llm.bloom import split_by_keys
from stowline.llm.rows import text_or_empty, unwrap_row, wrap_row
from stowline.llm.secret_rules import RULES, Rule
from stowline.operators.keyed import skew_join
from stowline.storage.saved_tables import SavedTables
from stowline.storage.workspace import materialize, materialize_measuring, scratch_scope

_FINDINGS = "array<struct<start: bigint, end: bigint, kind: string, rule: string, secret_start: bigint>>"
_SCANS = f"blob binary, rules array<string>, findings {_FINDINGS}"


class SecretLedger:
    """Scan results persisted under ``path``. An interrupted run commits nothing and is safe to retry.

    Input DataFrames need a ``text`` column and may have any others, such as a path and a revision.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        self._saved = SavedTables(spark, path)
        self._rules = {rule.version: rule for rule in rules}
        if not self._rules:
            raise ValueError("there must be at least one rule")

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and add a sorted ``findings`` array (start, end, kind, rule, secret_start) to each row.

        Offsets are in code points and ``end`` is exclusive. For an assignment, ``start`` points to the name
        and ``secret_start`` to the value. Null and empty texts have no findings.
        """
        self.update(file_versions)
        all_findings = self._scans().select(
            "blob", explode("findings").alias("finding")
        )
        current_findings = all_findings.filter(
            col("finding.rule").isin(list(self._rules))
        )
        findings_by_blob = current_findings.groupBy("blob").agg(
            sort_array(collect_list("finding")).alias("findings")
        )
        joined = skew_join(
            wrap_row(file_versions, blob=_blob_hash()),
            materialize(findings_by_blob),
            ["blob"],
            "left",
        )
        return unwrap_row(joined, findings=coalesce("findings", array()))

    @scratch_scope()
    def update(self, file_versions: DataFrame) -> int:
        """Scan and record new (blob, rule version) pairs, and return how many were scanned."""
        scanned_rules = (
            self._scans()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("done"))
        )
        pending_rules = array_except(lit(list(self._rules)), coalesce("done", array()))
        blob_counts = file_versions.groupBy(_blob_hash().alias("blob")).agg(
            count("*").alias("copies")
        )
        blobs = blob_counts.join(scanned_rules, "blob", "left").select(
            "blob", "copies", pending_rules.alias("rules")
        )
        blobs, metrics = materialize_measuring(blobs, pairs=F.sum(size("rules")))
        if not metrics["pairs"]:
            return 0
        unscanned = _find_unscanned_blobs(file_versions, blobs)
        self._saved.append(
            "scans",
            unscanned.select(
                "blob", "rules", _scan_for_secrets(self._rules).alias("findings")
            ),
        )
        self._saved.compact("scans", _SCANS)
        self._saved.commit()
        return metrics["pairs"]

    def _scans(self) -> DataFrame:
        return self._saved.read("scans", _SCANS)


def redact_secrets(
    docs: DataFrame,
    ledger: SecretLedger,
    placeholder: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace every secret in the documents with ``placeholder``. Overlapping secrets share one placeholder.

    If given, ``length_column`` is updated to the length of the redacted text in code points. Rows without
    secrets, including those with null text, are unchanged.
    """
    wrapped = wrap_row(docs, text=col("text")).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    scanned = ledger.scan(wrapped)
    has_secrets = size("findings") > 0

    def redact_batch(
        texts: Sequence[bytes], findings: Sequence[list[dict]]
    ) -> list[str]:
        return [
            _redact_text(text, spans, placeholder)
            for text, spans in zip(texts, findings, strict=True)
        ]

    redacted = apply_text_udf(
        redact_batch,
        "string",
        when(has_secrets, text_or_empty()).otherwise(""),
        col("findings"),
    )
    updates = {"text": when(has_secrets, col("redacted")).otherwise(col("text"))}
    if length_column:
        updates[length_column] = when(has_secrets, length("redacted")).otherwise(
            col("row")[length_column]
        )
    row = reduce(
        lambda acc, update: acc.withField(*update), updates.items(), col("row")
    )
    return unwrap_row(scanned.withColumn("redacted", redacted).select(row.alias("row")))


def _find_unscanned_blobs(file_versions: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return one row per blob that needs scanning, with its pending ``rules`` and its ``text``.

    Most blobs have the same pending rules: all on the first run, the revised ones after a change, otherwise none.
    These are processed in the task that reads them. Only the text of other blobs and of duplicates needs a shuffle.
    """
    common_rules = (
        blobs.groupBy("rules").count().orderBy(desc("count"), "rules").first()["rules"]
    )
    common_rules_col = lit(common_rules).cast("array<string>")
    is_pending = size("rules") > 0
    blobs_to_shuffle = blobs.filter(
        (col("rules") != common_rules_col) | (is_pending & (col("copies") > 1))
    )
    candidates, unmatched = split_by_keys(
        file_versions.select(_blob_hash().alias("blob"), text_or_empty().alias("text")),
        blobs_to_shuffle,
        "blob",
    )
    deduplicated = candidates.groupBy("blob").agg(first("text").alias("text"))
    pending = deduplicated.join(blobs.filter(is_pending).drop("copies"), "blob")
    return (
        pending.unionByName(unmatched.withColumn("rules", common_rules_col))
        if common_rules
        else pending
    )


def _blob_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _scan_for_secrets(rules: dict[str, Rule]) -> Column:
    def scan_blob(content: bytes, rule_versions: Sequence[str]) -> list[tuple]:
        text = content.decode(errors="replace")
        return [
            (start, end, rules[version].kind, version, secret_start)
            for version in rule_versions
            for start, secret_start, end in rules[version].places(text)
        ]

    return apply_text_udf(
        lambda texts, pending_rules: list(map(scan_blob, texts, pending_rules)),
        _FINDINGS,
        text_or_empty(),
        col("rules"),
    )


def _redact_text(content: bytes, findings: Sequence[dict], placeholder: str) -> str:
    text = content.decode(errors="replace")
    segments = []
    offset = 0
    for start, end in sorted(
        (finding["secret_start"], finding["end"]) for finding in findings
    ):
        if start >= offset:
            segments.append(text[offset:start])
        offset = max(offset, end)
    return placeholder.join([*segments, text[offset:]])
