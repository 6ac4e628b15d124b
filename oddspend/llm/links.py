"""Normalize URLs and extract page aliases from canonical links and meta refresh tags."""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from oddspend.llm.blocks import apply_block_udf
from oddspend.llm.columns import ascii_lower

# Also match comments and scripts so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_CANONICAL_PATTERN = r"""(?is)^link(?=.*?\srel\s*+=\s*+["']?canonical\b).*?\shref\s*+=\s*+["']?\s*+([^"'\s]++)"""
_REFRESH_PATTERN = (
    r"""(?is)^meta(?=.*?\shttp-equiv\s*+=\s*+["']?refresh\b)"""
    r""".*?\scontent\s*+=\s*+["']?[\d.\s]*+[;,]\s*+(?:url\s*+=\s*+)?["']?([^"'\s]++)"""
)
_ORIGIN_PATTERN = r"^(?:(?i:https?)://)?((?:[^/?#]*://)?[^/?#]*)"


def normalize_url(url: Column) -> Column:
    """Return the normalized URL, or null if it has no ``://``.

    Lowercases the host and strips the http(s) scheme, default port, UTM parameters and fragment.
    """
    origin = F.regexp_replace(
        ascii_lower(F.regexp_extract(url, _ORIGIN_PATTERN, 1)), r":(?:80|443)\z", ""
    )
    path_and_query = F.regexp_replace(
        F.regexp_extract(url, _ORIGIN_PATTERN + "/?([^#]*)", 2),
        "(?<=[?&])utm_[^&]*&?",
        "",
    )
    return F.when(
        url.contains("://"),
        F.concat(origin, F.lit("/"), F.rtrim(path_and_query, F.lit("?&"))),
    )


def _to_absolute_url(base: str | None, reference: str) -> str | None:
    try:
        return urljoin(base or "", unescape(reference))
    except ValueError:
        return None


def _resolve_references(block: pa.RecordBatch) -> pa.Array:
    references = block["references"]
    base_urls = block["url"].take(references.value_parent_indices()).to_pylist()
    targets = pa.array(
        map(_to_absolute_url, base_urls, references.flatten().to_pylist()), pa.string()
    )
    return pa.ListArray.from_arrays(references.offsets, targets)


def extract_alias_targets(url: Column, html: Column) -> Column:
    """Return the absolute target URLs of a page's canonical links and meta refresh tags; invalid URLs become null.

    The HTML stays in the JVM. Only the extracted references are sent to Python to be resolved.
    """
    tags = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_TAG_PATTERN), 1)
    references = F.transform(
        tags,
        lambda tag: F.concat(
            F.regexp_extract(tag, _CANONICAL_PATTERN, 1),
            F.regexp_extract(tag, _REFRESH_PATTERN, 1),
        ),
    )
    return apply_block_udf(
        _resolve_references,
        "array<string>",
        {"url": url, "references": F.array_remove(references, "")},
    )
