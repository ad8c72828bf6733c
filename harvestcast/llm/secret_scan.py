"""Incrementally scan all file versions for secrets, processing each distinct blob once per rule version.

Blobs are content-addressed by SHA-256. The scan log, an append-only Parquet table, records which rule
versions have scanned each blob and their findings, even when empty. A run scans only the pairs missing
from the log, then joins the findings back to all paths. The log stores offsets, never the secrets
themselves. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.frames import (
    content_digest,
    text_or_empty,
    enrich_from_lookup,
    workspace,
)
from harvestcast.llm.spans import find_match_spans
from harvestcast.sources.files import Location

SCAN_LOG_SCHEMA = "blob_id binary, rule_versions array<string>, findings array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """Detects matches of a Java regex `pattern` whose capture `group` has at least `min_length` characters.

    `needs` is a literal that every match must contain, used to prefilter texts.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    needs: str = ""

    @property
    def version(self) -> str:
        """A fingerprint of the rule's fields, so editing a rule triggers a rescan of existing blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, self.pattern, self.needs),
            lambda match: F.length(self._secret(match["value"])) >= self.min_length,
        )
        return F.transform(
            valid_matches,
            lambda m: F.struct(
                F.lit(self.version).alias("rule"),
                m["start"].alias("start"),
                m["end"].alias("end"),
            ),
        )

    def _secret(self, match: Column) -> Column:
        return (
            F.regexp_extract(match, self.pattern, self.group) if self.group else match
        )


# Assignments to credential names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16, needs="AKIA"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,30}PRIVATE KEY-----)?",
        needs="-----BEGIN",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", needs=".eyJ"
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", needs="_"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", needs="xox"),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", needs="://"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    file_versions: DataFrame,
    scan_log_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the scan log and add a `secrets` column with the findings for each row's `text`.

    Each row is one version of one file; other columns, such as path and commit, are passed through.
    `secrets` is an array of (kind, start, end) with code point offsets, sorted by start and then by
    position in `rules`. It replaces any existing column with that name.

    Null and empty texts have no secrets. Duplicate content is scanned once and every matching row gets
    the findings. Texts are never truncated. An empty input gives an empty result.
    """
    update_scan_log(file_versions, scan_log_dir, rules)
    rule_versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])
    rank = F.array_position(rule_versions, F.col("rule")).cast("int")
    findings_by_blob = (
        read_scan_log(file_versions.sparkSession, scan_log_dir)
        .select(F.col("blob_id").alias("key"), F.inline("findings"))
        .filter(rank > 0)
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", rank.alias("rank"), "end"))
            ).alias("spans")
        )
    )

    def build_secrets_struct(lookup_row: Column) -> Column:
        labelled_spans = F.transform(
            lookup_row["spans"],
            lambda s: F.struct(
                F.element_at(kinds, s["rank"]).alias("kind"),
                s["start"].alias("start"),
                s["end"].alias("end"),
            ),
        )
        return F.struct(F.coalesce(labelled_spans, F.array()).alias("secrets"))

    return enrich_from_lookup(
        file_versions,
        content_digest(text_or_empty()),
        findings_by_blob,
        build_secrets_struct,
    )


def update_scan_log(
    file_versions: DataFrame,
    scan_log_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> None:
    """Scan the (blob, rule version) pairs missing from the scan log and append the results.

    Log rows are self-contained and duplicates do not affect results, so an interrupted run is safe
    to retry.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    spark = file_versions.sparkSession
    blobs = file_versions.select(
        content_digest(text_or_empty()).alias("blob_id"), text_or_empty().alias("text")
    )
    completed_scans = (
        read_scan_log(spark, scan_log_dir)
        .groupBy("blob_id")
        .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
    )
    pending_rules = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    with workspace(spark) as scratch:
        pending_scans = scratch.table(
            blobs.select("blob_id")
            .distinct()
            .join(completed_scans, "blob_id", "left")
            .select("blob_id", pending_rules.alias("rule_versions"))
            .filter(F.size("rule_versions") > 0)
        )
        if pending_scans.isEmpty():
            return
        rule_findings = (
            F.when(
                F.array_contains("rule_versions", rule.version),
                rule.findings(F.col("text")),
            ).otherwise(F.array())
            for rule in rules
        )
        pending_blobs = blobs.join(pending_scans, "blob_id").dropDuplicates(["blob_id"])
        log_entries = pending_blobs.select(
            "blob_id", "rule_versions", F.concat(*rule_findings).alias("findings")
        )
        log_entries.write.mode("append").parquet(scan_log_dir)


def read_scan_log(spark: SparkSession, scan_log_dir: str) -> DataFrame:
    """Read the scan log, with one row per blob per run that scanned it. Empty before the first run."""
    if not Location(spark, scan_log_dir).exists():
        return (
            spark.range(0)
            .select(F.lit(None).cast(f"struct<{SCAN_LOG_SCHEMA}>").alias("row"))
            .select("row.*")
        )
    return spark.read.schema(SCAN_LOG_SCHEMA).parquet(scan_log_dir)
