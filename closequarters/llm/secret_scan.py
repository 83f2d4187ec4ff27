"""Incremental secret scanning using only built-in Spark functions.

Each version of a text is a blob, content-addressed by its SHA-256. A ledger records which blobs
were scanned with which rule versions, and the offsets of any secrets; it never stores the secrets
themselves. A run scans only the (blob, rule version) pairs missing from the ledger, so unchanged
texts are only hashed, duplicates are scanned once, and editing a rule reruns only that rule.
"""

from __future__ import annotations

import hashlib
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    inline,
    instr,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from closequarters.llm.expressions import let
from closequarters.llm.rows import wrap_rows_with_key, sanitize_text
from closequarters.llm.sieve import bloom_filter_join
from closequarters.operators.skew import lookup_join
from closequarters.sources.scratch import stage
from closequarters.sources.store import Store

SCANNED, FINDINGS = "scanned", "findings"
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex, which must not match the empty string, whose ``group`` captures the secret.

    Matches are leftmost and non-overlapping. Those whose secret is shorter than ``min_length``
    characters are then dropped. A finding spans the secret, or the full match if ``whole_match``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule is edited."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules, plus published key and token formats that are recognizable without a name.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", group=1, min_length=3),
)


class ScanLedger:
    """Scan history and findings per blob, in a ``Store`` at ``path``, which need not exist yet.

    The methods read ``text`` from a DataFrame with one row per path and version. Null or empty
    texts have no findings, and long texts are scanned in full. Duplicate rows are preserved,
    other columns may have any name, and empty input gives an empty result.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        self.store = Store(spark, path)
        self.rules = tuple(dict.fromkeys(rules))

    def record(self, docs: DataFrame) -> int:
        """Scan the (blob, rule version) pairs not yet in the ledger and return their count.

        The pairs and their findings are committed together, so an interrupted run is safe to retry.
        """
        with self.store.update() as update:
            blobs = (
                docs.select(_blob_hash())
                .distinct()
                .withColumn("rules", self._versions())
            )
            scanned = (
                update.read(SCANNED, like=blobs)
                .groupBy("blob")
                .agg(flatten(collect_list("rules")).alias("seen"))
            )
            pending_rules = array_except("rules", coalesce("seen", array())).alias(
                "rules"
            )
            pending = blobs.join(scanned, "blob", "left").select("blob", pending_rules)
            update.append(SCANNED, pending.filter(size("rules") > 0))
            pending = update.read_written(SCANNED)
            texts = docs.select(_blob_hash(), sanitize_text().alias("text"))
            update.append(
                FINDINGS, self._find(bloom_filter_join(texts, pending, "blob", "inner"))
            )
            return pending.agg(F.sum(size("rules"))).first()[0] or 0

    def scan(
        self, docs: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Call ``record``, then return each row's ``path_columns``, ``blob`` and ``findings``.

        Each finding has a ``kind`` and the ``start`` and ``end`` of its span, as zero-based code
        point offsets with the end exclusive. Findings are sorted by start, with ties broken by
        rule order.
        """
        self.record(docs)
        rule_position = array_position(self._versions(), col("rule")).alias("place")
        finding = struct("start", rule_position, "end", "kind")
        sorted_findings = sort_array(collect_list(finding))
        findings = transform(sorted_findings, lambda x: x.dropFields("place"))
        findings_by_blob = (
            self._findings().groupBy("blob").agg(findings.alias("findings"))
        )
        paths = docs.select(_blob_hash(), struct(*path_columns).alias("path"))
        return lookup_join(paths, stage(findings_by_blob, "findings"), ["blob"]).select(
            "path.*", "blob", coalesce("findings", array()).alias("findings")
        )

    def redact(
        self,
        docs: DataFrame,
        placeholder: str = PLACEHOLDER,
        derived: Mapping[str, Callable[[Column], Column]] | None = None,
    ) -> DataFrame:
        """Call ``record``, then replace each secret in ``text`` with ``placeholder``.

        Overlapping or adjacent secrets become one placeholder. Any ``derived`` columns present in
        ``docs`` are recomputed for the redacted rows. All other values are unchanged.
        """
        self.record(docs)
        secret_spans = stage(_merge_secret_spans(self._findings()), "secrets")
        joined = bloom_filter_join(
            wrap_rows_with_key(docs, _blob_hash()), secret_spans, "blob"
        ).withColumn(
            "redacted",
            when(isnotnull("secrets"), _redact_secrets(col("row.text"), placeholder)),
        )
        redacted, row = col("redacted"), col("row")
        updates = {"text": redacted} | {
            x.lower(): func(redacted) for x, func in (derived or {}).items()
        }

        def build_output_column(name: str) -> Column:
            updated = updates.get(name.lower())
            return (
                row[name] if updated is None else coalesce(updated, row[name])
            ).alias(name)

        return joined.select(*map(build_output_column, docs.columns))

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])

    def _findings(self) -> DataFrame:
        return self.store.read(FINDINGS).filter(
            array_contains(self._versions(), col("rule"))
        )

    def _find(self, pending: DataFrame) -> DataFrame:
        """Deduplicate blobs and apply their ``rules``. Offsets are cumulative sums of lengths."""
        match_window = Window.partitionBy("blob", "rule").orderBy("ordinal")
        return (
            pending.dropDuplicates(["blob"])
            .select("blob", inline(concat(*map(_matches, self.rules))))
            .withColumn("end", F.sum("advance").over(match_window) - col("behind"))
            .filter("is_long_enough")
            .selectExpr("blob", "rule", "kind", "end - length AS start", "end")
        )


def _blob_hash() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("blob")


def _matches(rule: SecretRule) -> Column:
    """Return a pending rule's matches, each with its end offset from the previous match's end."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match_struct(segment: Column, ordinal: Column) -> Column:
        span = segment["match" if rule.whole_match else "secret"]
        # Search from the end of the match, since the variable name may also contain the value.
        suffix_length = instr(reverse(segment["match"]), reverse(span)) - 1
        return struct(
            lit(rule.version).alias("rule"),
            lit(rule.kind).alias("kind"),
            ordinal.alias("ordinal"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            suffix_length.alias("behind"),
            length(span).alias("length"),
            (length(segment["secret"]) >= rule.min_length).alias("is_long_enough"),
        )

    matches = transform(
        F.filter(segments, lambda x: x["match"].isNotNull()), build_match_struct
    )
    rule_applies = array_contains("rules", rule.version) & regexp_like("text", pattern)
    return when(rule_applies, matches).otherwise(array())


def _merge_secret_spans(findings: DataFrame) -> DataFrame:
    """Merge each blob's overlapping or adjacent findings into sorted, disjoint ``secrets``."""
    span_window = Window.partitionBy("blob").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = when(col("start") <= prev_max_end, 0).otherwise(1)
    return (
        findings.withColumn("opens", starts_new_span)
        .withColumn("island", F.sum("opens").over(span_window))
        .groupBy("blob", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("blob")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("secrets"))
    )


def _redact_secrets(text: Column, placeholder: str) -> Column:
    """Replace the secret spans, slicing the text as UTF-32 for constant-time offset lookups."""
    starts = array_prepend(col("secrets.end"), lit(0).cast("long"))
    ends = array_append(col("secrets.start"), length(text).cast("long"))

    def extract_clean_segments(utf32: Column) -> Column:
        segments = zip_with(
            starts, ends, lambda lo, hi: substr(utf32, 4 * lo + 1, 4 * (hi - lo))
        )
        # Decoding strips a leading byte-order mark, so prepend one to preserve any in the text.
        return transform(
            segments, lambda x: decode(concat(lit(BOM_UTF32_BE), x), "UTF-32")
        )

    return array_join(let(encode(text, "UTF-32"), extract_clean_segments), placeholder)
