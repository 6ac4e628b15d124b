import random
import re
from collections import Counter

from oddspend.llm import queries
from oddspend.llm.license_scan import find_licenses
from oddspend.llm.license_signatures import SIGNATURES
from tests.llm.corpus import create_docs_df, create_docs_table, with_conflicting_columns
from tests.support import write_table

PHRASE_LABELS = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
LICENSE_CASES = {
    "Released under the MIT License.": ["mit"],
    "Please submit license forms.": [],
    "SPDX-License-Identifier: Apache-2.0 OR GPL-3.0-or-later": [
        "apache-2.0",
        "gpl-3.0-or-later",
    ],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License, version 3": ["agpl-3.0"],
    "GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License,"
    " or (at your option) any later version.": ["gpl-2.0-or-later"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-sa-4.0",
    ],
    "https://creativecommons.org/licenses/by-nd/": ["cc-by-nd"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
}


def split_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text),
    )


def reference_phrase_stats(text: str) -> tuple:
    words = split_words(text)
    ngrams = (
        (i, tuple(words[i : i + length]))
        for i in range(len(words))
        for length in (2, 3)
    )
    matches = {
        i: PHRASE_LABELS[phrase] for i, phrase in ngrams if phrase in PHRASE_LABELS
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def reference_license_labels(text: str) -> list[str]:
    """Match every signature without the keyword prefilter and resolve overlaps by pairwise comparison."""
    normalized = f" {' '.join(split_words(text))} "
    detections = [
        (*match.span(), rule.priority, rank)
        for rank, rule in enumerate(SIGNATURES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def is_suppressed(start: int, end: int, priority: int, rank: int) -> bool:
        overlapping = [
            other for other in detections if other[0] < end and start < other[1]
        ]
        return any(
            p > priority
            or p == priority
            and s <= start
            and e >= end
            and ((s, e) != (start, end) or r < rank)
            for s, e, p, r in overlapping
        )

    return sorted(
        {
            SIGNATURES[detection[3]].label
            for detection in detections
            if not is_suppressed(*detection)
        }
    )


def test_phrase_counts_and_positions_match_reference(spark, corpus, tmp_path):
    texts = [
        *LICENSE_CASES,
        "MİT LICENSE mit\u00a0license",
        "_MIT__license_apache\nLicense",
    ]
    rows = corpus + list(enumerate(texts, 1000))
    rows += [(5000, "é MIT license, " * 20_000), (5001, None)]
    actual = queries.license_labels(
        spark, write_table(tmp_path, "documents", create_docs_table(rows))
    ).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (doc_id, *reference_phrase_stats(text or "")) for doc_id, text in rows
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_most_specific_signature_takes_precedence(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, enumerate(LICENSE_CASES)))
    assert [row.labels for row in sorted(find_licenses(docs_df).collect())] == list(
        LICENSE_CASES.values()
    )
    assert find_licenses(docs_df.limit(0)).collect() == []


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate random text matching the pattern. Supports only the regex constructs used in signatures."""
    pattern = re.sub(
        r"\[(\w+)\]",
        lambda char_class: rng.choice(char_class[1]),
        pattern.replace("(?: [^ ]+){0,8}", " x"),
    )
    pattern = f"(?:{re.sub(r'([\w ])\?', lambda optional: rng.choice(['', optional[1]]), pattern)})"
    while group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        choice = rng.choice(group[1].split("|") + [""] * len(group[2]))
        pattern = pattern[: group.start()] + choice + pattern[group.end() :]
    return pattern


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    assert len(SIGNATURES) > 300
    for rule in SIGNATURES:
        for example in {generate_matching_text(rule.pattern, rng) for _ in range(40)}:
            assert re.fullmatch(rule.pattern, example) and set(rule.keywords) <= set(
                example.split()
            ), (rule, example)


def test_prefiltered_search_matches_brute_force(spark):
    rng = random.Random(1)
    examples = [generate_matching_text(rule.pattern, rng) for rule in SIGNATURES]
    texts = [
        ", ".join([example.title(), *rng.sample(examples, 12)]) for example in examples
    ]
    actual = sorted(find_licenses(create_docs_df(spark, enumerate(texts))).collect())
    assert [row.labels for row in actual] == list(map(reference_license_labels, texts))
