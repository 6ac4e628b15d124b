"""Read a tokenizer file and split texts into pre-tokens, the units within which BPE merges are applied.

Two ``tokenizer.json`` configurations are supported: byte-level BPE, which preserves every byte, and BPE with an
end-of-word suffix, which lowercases and drops whitespace. For non-Latin text, character classification and
normalization are delegated to the ``tokenizers`` library, whose Unicode version differs from Python's.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from oddspend.llm.blocks import (
    to_binary_array,
    to_list_array,
    iter_blocks,
    to_byte_buffer,
)
from oddspend.sources import files

ExpandFn = Callable[[pa.Array], pa.ListArray]

# Vocabularies map printable bytes to themselves and all other bytes, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {
    byte: 0x100 + i
    for i, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Visible characters below the combining marks: NFC leaves them unchanged, and all Unicode versions agree on them.
_LATIN_WORD_PATTERN = r"^[\x21-\x7E\x{A1}-\x{2FF}]*$"


def bytes_to_token(token_bytes: bytes) -> str:
    return token_bytes.decode("latin-1").translate(_BYTE_TO_UNICODE)


def token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read tokenizer JSON from a local file or a Spark-readable URL. Raise ``ValueError`` if it is unsupported."""
    spec = (
        files.read_json(spark, path)
        if "://" in path
        else json.loads(Path(path).read_bytes())
    )
    create_splitter(spec)
    return json.dumps(spec)


def _flat_map_distinct(
    slices: list[pa.ListArray], expand: ExpandFn
) -> Iterator[pa.ListArray]:
    """Flat-map ``expand`` over the list items in ``slices``, evaluating each distinct item only once."""
    dict_encoded = pa.concat_arrays(
        [lists.flatten() for lists in slices]
    ).dictionary_encode()
    expanded = expand(dict_encoded.dictionary)
    offset = 0
    for lists in slices:
        parts = expanded.take(
            dict_encoded.indices.slice(offset, lists.offsets[-1].as_py())
        )
        offset += len(parts)
        yield pa.ListArray.from_arrays(parts.offsets.take(lists.offsets), parts.values)


def _iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        block["text"]
        for block in iter_blocks([pa.record_batch({"text": texts})], "text")
    )


class _Splitter:
    """Base class for pre-tokenizers. A special token always forms its own pre-token."""

    def __init__(self, spec: dict):
        self.specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or rb"[^\s\S]")
        )
        spec_without_vocab = spec | {
            "added_tokens": [],
            "model": spec["model"] | {"vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(spec_without_vocab))
        if any(
            len(self._cut_by_library(special.decode())) < 2 for special in self.specials
        ):
            raise ValueError(
                "Added tokens that look like ordinary words are not supported"
            )

    def _cut_by_library(self, text: str) -> list[bytes]:
        normalizer = self._library.normalizer
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        return [token_to_bytes(pre_token) for pre_token, _ in pre_tokens]


class ByteLevelSplitter(_Splitter):
    """Split into contractions, whitespace runs, and letter, number or symbol runs with an optional leading space."""

    def __init__(self, spec: dict):
        super().__init__(spec)
        self._classes = np.zeros(0x200000, np.uint8)
        self._learn(np.arange(0x80))

    def _learn(self, code_points: np.ndarray) -> None:
        """Cache the class of each unseen code point by checking which sample character it forms one pre-token with."""
        samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ):
            matches = (
                kind
                for kind, sample in samples.items()
                if len(self._cut_by_library(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)

    def _classify(self, padded: np.ndarray) -> np.ndarray:
        """Return, for each UTF-8 byte, the class of the character it belongs to."""
        classes = self._classes.take(padded)
        lead_positions = np.flatnonzero(padded >= 0xC0)
        widths = 2 + (padded[lead_positions] >= 0xE0) + (padded[lead_positions] >= 0xF0)
        for width in (2, 3, 4):
            byte_positions = lead_positions[widths == width][:, None] + np.arange(width)
            payload = padded[byte_positions] & [0x7F >> width, *[0x3F] * (width - 1)]
            code_points = payload @ (1 << 6 * np.arange(width)[::-1])
            self._learn(code_points)
            classes[byte_positions] = self._classes[code_points][:, None]
        return classes

    def borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all pre-token boundaries in ``data``, a buffer of valid UTF-8 texts."""
        special_spans = []
        if self._special.search(content := data.tobytes()):
            text_spans = zip(offsets.tolist(), offsets[1:].tolist())
            special_spans = [
                match.span()
                for start, end in text_spans
                for match in self._special.finditer(content, start, end)
            ]
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        is_hard_boundary = np.zeros(len(padded), bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            np.array(special_spans, np.int64)
        ] = True

        classes = self._classify(padded)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:] |= classes[1:] != classes[:-1]
        # Split off the last character of a whitespace run; if it is a plain space, attach it to the next pre-token.
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & is_boundary[1:] & ~is_hard_boundary[1:]
        )
        is_boundary[last_spaces + 1] = padded[last_spaces] != 0x20
        for _ in range(2):
            last_spaces -= padded[last_spaces] & 0xC0 == 0x80
        is_boundary[last_spaces] = True

        apostrophes = np.flatnonzero(is_boundary & (padded == ord("'")))
        for contraction in _CONTRACTIONS:
            starts = apostrophes
            for i in range(1, len(contraction)):
                starts = starts[
                    (padded[starts + i] == contraction[i])
                    & ~is_hard_boundary[starts + i]
                ]
            is_boundary[starts + 1], is_boundary[starts + len(contraction)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary[: len(data) + 1])

    def cut(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the pre-tokens of each text, one batch of texts at a time."""
        for data, offsets in map(to_byte_buffer, _iter_text_slices(texts)):
            boundaries = self.borders(data, offsets)
            yield to_list_array(
                to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
            )

    def flat_map(self, texts: pa.Array, expand: ExpandFn) -> Iterator[pa.ListArray]:
        """Flat-map ``expand`` over each text's pre-tokens, yielding one batch of texts at a time."""
        return _flat_map_distinct(list(self.cut(texts)), expand)


class WordSplitter(_Splitter):
    """Lowercase and split into letter runs, single digits, contractions and symbol runs."""

    _PIECE_OR_WORD_END = regex.compile(_WORD_PATTERN + "|\n")

    def _cut_latin(self, words: pa.Array) -> pa.ListArray:
        lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(self._PIECE_OR_WORD_END.findall(lines), pa.string())
        is_pre_token = pc.not_equal(matches, "\n")
        ends = np.flatnonzero(~is_pre_token.to_numpy(zero_copy_only=False))
        return to_list_array(
            matches.filter(is_pre_token).cast(pa.binary()),
            np.concatenate([[0], ends - np.arange(len(ends))]),
        )

    def _cut_any(self, word: bytes) -> list[bytes]:
        pre_tokens = []
        for part in self._special.split(word):
            pre_tokens += (
                [part] if part in self.specials else self._cut_by_library(part.decode())
            )
        return pre_tokens

    def _cut(self, words: pa.Array) -> pa.ListArray:
        has_special = pc.match_substring_regex(words, self._special.pattern.decode())
        is_latin = pc.and_not(
            pc.match_substring_regex(words, _LATIN_WORD_PATTERN), has_special
        ).to_numpy(zero_copy_only=False)
        fallback_splits = map(
            self._cut_any, words.filter(~is_latin).cast(pa.binary()).to_pylist()
        )
        pre_tokens = pa.concat_arrays(
            [
                self._cut_latin(words.filter(is_latin)),
                pa.array(fallback_splits, pa.list_(pa.binary())),
            ]
        )
        return pre_tokens.take(
            np.where(
                is_latin, np.cumsum(is_latin), is_latin.sum() + np.cumsum(~is_latin)
            )
            - 1
        )

    def flat_map(self, texts: pa.Array, expand: ExpandFn) -> Iterator[pa.ListArray]:
        """Flat-map ``expand`` over each text's pre-tokens, yielding one batch of texts at a time."""

        def expand_words(distinct_words: pa.Array) -> pa.ListArray:
            return pa.concat_arrays(
                list(
                    _flat_map_distinct(
                        list(map(self._cut, _iter_text_slices(distinct_words))), expand
                    )
                )
            )

        return _flat_map_distinct(
            list(map(pc.ascii_split_whitespace, _iter_text_slices(texts))), expand_words
        )


def _is_byte_level(step: dict, *, splitting: bool) -> bool:
    return (
        step.get("type") == "ByteLevel"
        and not step["add_prefix_space"]
        and step.get("use_regex", True) == splitting
    )


def create_splitter(spec: dict) -> ByteLevelSplitter | WordSplitter:
    model = spec["model"]
    normalizer = spec["normalizer"] or {}
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [
        token["normalized"] for token in spec["added_tokens"] if normalizer
    ]
    if model.get("type") == "BPE" and not any(unsupported_options):
        if not normalizer and _is_byte_level(pre_tokenizer, splitting=True):
            return ByteLevelSplitter(spec)
        *leading_steps, last_step = pre_tokenizer.get("pretokenizers") or [{}]
        has_word_normalizers = normalizer.get("normalizers") == _WORD_NORMALIZERS
        if (
            has_word_normalizers
            and leading_steps == [_WORD_SPLIT]
            and _is_byte_level(last_step, splitting=False)
        ):
            return WordSplitter(spec)
    raise ValueError(
        "The tokenizer is neither plain byte-level BPE nor lower-cased BPE with word ends"
    )
