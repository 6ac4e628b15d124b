"""Detect credentials, including multi-part ones that are only identifiable in combination. Uses no UDFs.

A credential has up to three parts: an identifier, a secret and an endpoint. Some parts are high-confidence matches.
Others, such as a user name, a short password or a host, are low-confidence and are reported only if a complementary
part occurs nearby in the same scope, which is a paragraph or a section of a configuration file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddspend.llm.columns import text_or_empty
from oddspend.llm.spans import explode_match_spans, find_matches, with_proximity_flag
from oddspend.runtime import materialize


@dataclass(frozen=True)
class Detector:
    kind: str
    role: str
    pattern: str


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_NAME_PATTERN = (
    "(?i:password|passwd|secret|token|api_?key)" + _ASSIGNMENT_PATTERN
)
_MIN_HIGH_CONFIDENCE_LENGTH = 8

# These kinds are reported even without a complementary match nearby.
HIGH_CONFIDENCE_KINDS = ("assign", "access", "hex")
DETECTORS = (
    Detector("assign", "secret", _SECRET_NAME_PATTERN + "[A-Za-z0-9+/_.=-]+"),
    Detector("access", "identifier", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "secret", "[0-9a-f]{32,}"),
    Detector(
        "identifier",
        "identifier",
        r"(?i:user(?:_?name|_?id)?|login|(?:client|app|tenant|key)_?id|account_?(?:name|s?id))"
        rf"{_ASSIGNMENT_PATTERN}[\w.@-]+",
    ),
    Detector("account", "identifier", r"A(?<!\wA)(?:SIA[A-Z0-9]{16}|C[0-9a-f]{32})\b"),
    Detector(
        "passphrase",
        "secret",
        r"(?i:pwd|pass(?:phrase|code)?|(?:account|access|private)_?key)"
        + _ASSIGNMENT_PATTERN
        + r"""[^\s"',;]{4,}""",
    ),
    Detector(
        "key",
        "secret",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{24})(?=[A-Za-z+/]*+\d)(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])"
        r"[A-Za-z0-9+/]++={0,2}",
    ),
    Detector(
        "endpoint",
        "endpoint",
        r"(?:https?|s?ftp|ssh|ldaps?|smtps?|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?)://"
        r"(?:[^\s/@]++@)?[\w.-]*\w(?::\d+)?",
    ),
    Detector("userinfo", "secret", r"://[^\s/:@]*+:[^\s/@]++@"),
    Detector(
        "host",
        "endpoint",
        r"(?i:host(?:name)?|server|endpoint)"
        + _ASSIGNMENT_PATTERN
        + r"[\w.-]++(?!://)(?::\d+)?",
    ),
    Detector("break", "scope", r"\n[\x20\t\r]*+(?:\n|---|\[[^\[\]\n]++\])"),
)


def _run_detectors(docs: DataFrame) -> DataFrame:
    """Return each detector's matches. Low-confidence non-secret detectors only run on texts with a secret match."""
    match_exprs = {
        detector: find_matches(text_or_empty(), F.lit(detector.pattern))
        for detector in DETECTORS
    }
    first_pass = {
        d.kind: expr
        for d, expr in match_exprs.items()
        if d.role == "secret" or d.kind in HIGH_CONFIDENCE_KINDS
    }
    has_secret = F.coalesce(
        *(d.kind for d in DETECTORS if d.role == "secret")
    ).isNotNull()
    all_matches = F.array(
        *(
            d.kind if d.kind in first_pass else F.when(has_secret, expr)
            for d, expr in match_exprs.items()
        )
    )
    first_pass_df = docs.select("doc_id", "text").withColumns(first_pass)
    return first_pass_df.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        all_matches.alias("searches"),
    )


def _extract_candidate_spans(matches_df: DataFrame) -> DataFrame:
    """Return ``(row, scope, rank, kind, role, start, end)`` for every candidate, regardless of confidence."""
    kinds = F.lit([d.kind for d in DETECTORS])
    roles = F.lit([d.role for d in DETECTORS])
    spans_df = explode_match_spans(
        matches_df.select("row", F.posexplode("searches").alias("rank", "matches")),
        ["row", "rank"],
    )
    kind = kinds[F.col("rank")]
    is_short = (kind == "assign") & (
        F.length(F.regexp_replace("found", "^" + _SECRET_NAME_PATTERN, ""))
        < _MIN_HIGH_CONFIDENCE_LENGTH
    )
    labeled_df = spans_df.withColumns(
        {
            "kind": F.when(is_short, "short").otherwise(kind),
            "role": roles[F.col("rank")],
        }
    )
    scope_id = F.count_if(F.col("role") == "scope").over(
        Window.partitionBy("row").orderBy("start")
    )
    return labeled_df.select(
        "row", scope_id.alias("scope"), "rank", "kind", "role", "start", "end"
    ).filter("role != 'scope'")


def find_secrets(docs: DataFrame, *, reach: int = 200) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``(kind, role, start, end, linked)``, for each row of ``docs``.

    Positions are zero-based code point offsets with exclusive ends. A span covers the whole match, including the
    name before an assigned value. Spans are sorted by start, then in ``DETECTORS`` order. A secret and an
    identifier or endpoint are ``linked`` if they share a scope and are fewer than ``reach`` characters apart.
    An assigned value of under eight characters gets the low-confidence kind ``short``.

    A null or empty text has no secrets. Rows are scanned independently, so ids may be null or duplicated. Other
    columns are dropped.
    """
    matches_df = materialize(_run_detectors(docs))
    is_complementary = F.expr("(role = 'secret') != (other.role = 'secret')")
    candidates_df = with_proximity_flag(
        _extract_candidate_spans(matches_df),
        ["row", "scope"],
        is_complementary,
        "linked",
        reach=reach,
        bin_width=max(2 * reach, 64),
    )
    findings_df = candidates_df.filter(
        F.col("linked") | F.col("kind").isin(*HIGH_CONFIDENCE_KINDS)
    )
    sorted_spans_sql = "sort_array(collect_list(struct(start, rank, struct(kind, role, start, end, linked) AS span))).span"
    secrets_df = findings_df.groupBy("row").agg(
        F.expr(sorted_spans_sql).alias("secrets")
    )
    return matches_df.join(secrets_df, "row", "left").selectExpr(
        "doc_id", "coalesce(secrets, array()) AS secrets"
    )
