"""Detect credentials in text, including those identifiable only from co-occurring matches.

A credential has up to three *roles*: an identifier, a secret and an endpoint. High-confidence
patterns are always reported. Others, such as a username, an IP address or a random-looking string,
are *weak*: they are reported only if a complementary match occurs in the same *scope*, that is, the
same paragraph or configuration section. This module uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.frames import join_results, merge_spans, or_empty, row_key, span
from pagetide.plans.lineage import evaluate_once, stage
from pagetide.plans.names import unique_column_name

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Detects the leftmost non-overlapping matches of ``pattern`` that also match ``check``."""

    kind: str
    role: str | None
    pattern: str
    check: str = ""
    weak: bool = True


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"


def _build_setting_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"(?i)(?<![a-z])(?:{key_pattern}){_ASSIGNMENT_PATTERN}{value_pattern}"


DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        check=rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}",
        weak=False,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", weak=False),
    Detector("hex", SECRET, "[0-9a-f]{24,}", weak=False),
    Detector(
        "blob",
        SECRET,
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector(
        "pass",
        SECRET,
        _build_setting_pattern("pwd|pass|passphrase|pin", r"""[^\s"',;]{4,}"""),
    ),
    Detector(
        "user",
        IDENTIFIER,
        _build_setting_pattern(
            "user(?:_?name)?|login|uid|(?:client|account)_?id", r"[\w.@-]{2,}"
        ),
    ),
    Detector(
        "url",
        ENDPOINT,
        r"""(?<![A-Za-z0-9+])[A-Za-z][A-Za-z0-9+]{1,15}+://[^\s"'<>]+""",
    ),
    Detector(
        "host",
        ENDPOINT,
        _build_setting_pattern(
            "host(?:name)?|server|endpoint", r"[\w.-]{3,}+(?!://)(?::\d+)?"
        ),
    ),
    Detector(
        "address",
        ENDPOINT,
        rf"(?<![\w.]){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.?\d)(?::\d+)?",
    ),
)

# A scope ends at an empty line, or at a section header in square brackets.
_SCOPE_END = Detector(
    "scope_end", None, r"\n[\t\r\x20]*+(?:\[[^\]\n]*+\][\t\r\x20]*+)?(?=\n)"
)


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int | None = None
) -> DataFrame:
    """Add ``findings``: structs of ``start``, ``end``, ``kind``, ``role`` and ``linked``.

    Offsets are zero-based code points, with exclusive ends. Findings are sorted by start, then by
    detector order; findings of different kinds may overlap. Two matches are ``linked`` if they
    share a scope and exactly one is a secret. If set, ``reach`` is the maximum number of characters
    between them. Each secret also has the spans of its nearest linked ``identifier`` and
    ``endpoint``, or null; ties go to the earlier match. Null and empty texts have no findings.
    """
    candidates_df = _with_links(stage(_extract_candidates(docs, detectors)), reach)
    kinds = F.array(*(F.lit(detector.kind) for detector in detectors))
    finding = F.struct(
        "start",
        "end",
        kinds[F.col("detector")].alias("kind"),
        "role",
        "linked",
        IDENTIFIER,
        ENDPOINT,
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "detector", finding.alias("finding")))
    )
    reportable_df = candidates_df.where("linked OR NOT weak")
    findings_df = reportable_df.groupBy("row").agg(
        sorted_findings["finding"].alias("findings")
    )
    return join_results(docs, stage(findings_df)).withColumn(
        "findings", or_empty("findings")
    )


def list_credentials(scanned_df: DataFrame) -> DataFrame:
    """List the credentials to revoke, with one row per linked secret in ``findings``.

    Returns ``doc_id``, the secret's ``kind``, and the ``secret``, ``identifier`` and ``endpoint``
    spans; one of the last two may be null. The result contains no document text, so it can be shared.
    """
    secrets = F.filter(
        "findings", lambda finding: finding["linked"] & (finding["role"] == SECRET)
    )
    return scanned_df.select("doc_id", F.inline(secrets)).select(
        "doc_id",
        "kind",
        span(F.col("start"), F.col("end")).alias(SECRET),
        IDENTIFIER,
        ENDPOINT,
    )


def redact(scanned_df: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each merged ``findings`` span in ``text`` with ``placeholder``, preserving nulls."""
    spans_col, chars_col = (
        unique_column_name(prefix, scanned_df) for prefix in ("spans", "letters")
    )
    # Pairing the sorted starts with the sorted ends covers the same characters.
    sorted_spans = F.zip_with(
        F.col("findings.start"), F.sort_array("findings.end"), span
    )
    chars = F.when(F.size("findings") > 0, F.split("text", ""))
    df = evaluate_once(scanned_df, **{spans_col: sorted_spans, chars_col: chars})
    df = df.withColumn(spans_col, merge_spans(spans_col))
    clean_segments = F.zip_with(
        F.array_prepend(F.col(spans_col)["end"], 0),
        F.array_append(F.col(spans_col)["start"], F.size(chars_col)),
        lambda start, end: F.array_join(F.slice(chars_col, start + 1, end - start), ""),
    )
    return df.withColumn(
        "text",
        F.when(
            F.size("findings") > 0, F.array_join(clean_segments, placeholder)
        ).otherwise(F.col("text")),
    ).drop(spans_col, chars_col)


def _extract_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return candidate matches with span and ``scope``, skipping texts that cannot have findings."""
    prefilters = (
        detector
        for detector in detectors
        if detector.role == SECRET or not detector.weak
    )
    filtered_df = docs.where(
        reduce(or_, (F.col("text").rlike(detector.pattern) for detector in prefilters))
    )
    matches = (
        _extract_matches(index, detector)
        for index, detector in enumerate([*detectors, _SCOPE_END])
    )
    matches_df = filtered_df.select(row_key(), F.inline(F.concat(*matches))).distinct()

    detector_window = Window.partitionBy("row", "detector").orderBy("ordinal")
    end = F.sum(F.col("gap") + F.col("length")).over(detector_window).cast("int")
    spans_df = matches_df.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    scope = F.count_if(F.col("role").isNull()).over(
        Window.partitionBy("row").orderBy("start")
    )
    scoped_df = (
        spans_df.where("valid")
        .withColumn("scope", scope)
        .where(F.col("role").isNotNull())
    )
    return scoped_df.select("row", "scope", "detector", "role", "weak", "start", "end")


def _extract_matches(detector_index: int, detector: Detector) -> Column:
    """Return a detector's matches, each with the preceding ``gap`` length used to derive offsets."""
    segments = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(detector.pattern), 0).alias("match"),
        F.split("text", detector.pattern).alias("gap"),
    )
    return F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, ordinal: F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.role).cast("string").alias("role"),
            F.lit(detector.weak).alias("weak"),
            ordinal.alias("ordinal"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            segment["match"].rlike(detector.check).alias("valid"),
        ),
    )


def _with_links(candidates_df: DataFrame, reach: int | None) -> DataFrame:
    """Add the ``linked`` flag and each secret's nearest ``identifier`` and ``endpoint`` spans."""
    is_secret = F.col("role") == SECRET
    conditions = {IDENTIFIER: is_secret, ENDPOINT: is_secret, SECRET: ~is_secret}
    links = {
        role: F.when(can_link, _nearest_span(role, reach))
        for role, can_link in conditions.items()
    }
    return candidates_df.withColumns(links).withColumn(
        "linked", F.coalesce(*links).isNotNull()
    )


def _nearest_span(role: str, reach: int | None) -> Column:
    """Return the span of the nearest match with ``role`` in the same scope, or null.

    A window scan in each direction avoids a self-join: the nearest match is either the preceding
    match that ends last or the following match that starts first.
    """
    scope_window = Window.partitionBy("row", "scope")
    start = F.col("start")
    end = F.col("end")

    def build_sort_key(*order_cols: Column) -> Column:
        return F.when(
            F.col("role") == role, F.struct(*order_cols, span(start, end).alias("span"))
        )

    def with_gap(other: Column) -> Column:
        gap = F.greatest(other["start"] - end, start - other["end"])
        in_range = gap.isNotNull() if reach is None else gap <= reach
        return F.when(in_range, F.struct(gap.alias("gap"), other.alias("span")))

    preceding = F.min(build_sort_key(-end)).over(scope_window.orderBy(start))["span"]
    following = F.min(build_sort_key()).over(scope_window.orderBy(start.desc()))["span"]
    return F.least(with_gap(preceding), with_gap(following))["span"]
