"""Tests for secret scanning. All credentials in this module are fake."""

import random
import re
from collections import Counter

from oddspend.llm import queries
from oddspend.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    create_docs_df,
    create_docs_table,
    sha256,
    with_conflicting_columns,
)
from tests.support import write_table

ACCESS_ID = "AKIA" + "MADEUP12" * 2
KEY = "madeUP/1" * 5
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def reference_secret_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_high_confidence_secrets_match_reference_regex(spark, corpus, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "Secret",
        "=",
        " : ",
        '"',
        " ",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "ABCD1234", "0123abcd" * 2]
    rows = corpus + [
        (1000 + i, "".join(rng.choices(fragments, k=40))) for i in range(400)
    ]
    rows += [(5000, f"é token={'0a' * 16} " * 20_000), (5001, None)]
    actual = queries.secret_spans(
        spark, write_table(tmp_path, "documents", create_docs_table(rows))
    ).collect()

    def summarize(spans: list[str]) -> tuple:
        return *(
            sum(span.startswith(kind) for span in spans)
            for kind in HIGH_CONFIDENCE_PATTERNS
        ), sha256(",".join(spans))

    assert Counter(row[:5] for row in actual) == Counter(
        (i, *summarize(reference_secret_spans(text or ""))) for i, text in rows
    )
    for row in actual:
        assert (
            summarize(
                [
                    span
                    for span in row.spans.split(",")
                    if span.split(":")[0] in HIGH_CONFIDENCE_PATTERNS
                ]
            )
            == row[1:5]
        )


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    cases = {
        "user=ada": [],
        f"just {KEY} alone": [],
        "user=ada host=db.test": [],
        "pwd=letmein password=short": [],
        "user=ada pwd=letmein": [("user=ada", True), ("pwd=letmein", True)],
        "Server=db.test:1433;Password=abc;": [
            ("Server=db.test:1433", True),
            ("Password=abc", True),
        ],
        f"😀 {ACCESS_ID}\n{KEY}": [(ACCESS_ID, True), (KEY, True)],
        f"{ACCESS_ID}\n \n{KEY}": [(ACCESS_ID, False)],
        "[a]\nuser=ada\n[b]\npwd=letmein": [],
        f"{ACCESS_ID}{' ' * 199}{KEY}": [(ACCESS_ID, True), (KEY, True)],
        f"{ACCESS_ID}{' ' * 200}{KEY}": [(ACCESS_ID, False)],
        "see https://docs.test/page": [],
        "postgres://ada:pw@db.test:5432/x": [
            ("postgres://ada:pw@db.test:5432", True),
            ("://ada:pw@", True),
        ],
    }
    texts = list(cases)
    docs_df = with_conflicting_columns(create_docs_df(spark, enumerate(cases)))
    spans_by_text = {
        texts[doc_id]: spans for doc_id, spans in find_secrets(docs_df).collect()
    }
    assert {
        text: [(text[s.start : s.end], s.linked) for s in spans]
        for text, spans in spans_by_text.items()
    } == cases
    assert find_secrets(docs_df.limit(0)).collect() == []
