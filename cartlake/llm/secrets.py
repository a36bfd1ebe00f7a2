"""Detect credentials in text using regex patterns and structural validation of encoded keys and tokens."""

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartlake.llm.key_formats import (
    MIN_KEY_BYTES,
    decode_base64,
    decode_hex,
    is_signed_token,
    detect_pem_private_key,
    detect_private_key,
)
from cartlake.llm.tasks import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("der", "openssh", "openpgp", "pem", "jwt")

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
# Maps each kind to its regex and the minimum length of the capture group.
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT + "([A-Za-z0-9+/_.=-]+)", re.ASCII), 6),
    "access": (re.compile("(AKIA[A-Z0-9]{16,})"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
_JWT = re.compile(
    r"(?<![\w-])(?=(e[wy][\w-]{14,}+)\.([\w-]*+)\.([\w-]{43,}+))", re.ASCII
)
_PADDING = re.compile("={0,2}")
# Prefilter: every finding contains a match of this regex, so Arrow can rule out other texts in one pass.
_ANY_CANDIDATE = _ASSIGNMENT + "|AKIA|[A-Za-z0-9+/_-]{24}"

Span = tuple[str, int, int]


class _Encoding(NamedTuple):
    """A binary-to-text encoding in which each block of ``characters`` characters decodes to ``bytes`` bytes."""

    alphabet: str
    characters: int
    bytes: int
    decode: Callable


_ENCODINGS = (
    _Encoding("[A-Za-z0-9+/_-]", 4, 3, decode_base64),
    _Encoding("[0-9A-Fa-f]", 2, 1, decode_hex),
)


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )


def _find_jwt_spans(text: str) -> Iterator[Span]:
    return (
        ("jwt", match.start(), match.end(3))
        for match in _JWT.finditer(text)
        if is_signed_token(*match.groups())
    )


def _find_encoded_candidates(text: str, alphabet: str) -> Iterator[list[re.Match]]:
    """Yield the line matches of each run of encoded data, allowing indentation and JSON-escaped line breaks."""
    line_pattern = re.compile(rf"\\[rn]|({alphabet}+)")
    for candidate in re.finditer(
        rf"\\[rn]|(?:{alphabet}{{24,}}+(?:\s|\\[rn])*+)++{alphabet}*+", text
    ):
        if len(candidate[0]) >= MIN_KEY_BYTES:
            yield [
                line
                for line in line_pattern.finditer(text, *candidate.span())
                if line[1]
            ]


def _find_private_key_spans(text: str, encoding: _Encoding) -> Iterator[Span]:
    """Yield spans of keys starting on any line. Each ends at the key's declared length to exclude trailing text."""
    for lines in _find_encoded_candidates(text, encoding.alphabet):
        encoded, offsets = "".join(line[1] for line in lines), [
            0,
            *accumulate(len(line[1]) for line in lines),
        ]
        decoded_by_shift = [
            memoryview(encoding.decode(encoded[shift:]))
            for shift in range(encoding.characters)
        ]
        end = 0
        for line, offset in zip(lines, offsets):
            block_idx, shift = divmod(offset, encoding.characters)
            data = decoded_by_shift[shift][block_idx * encoding.bytes :]
            if offset >= end and (
                key := detect_private_key(data) or detect_pem_private_key(data)
            ):
                kind, length = key
                end = offset + math.ceil(length * encoding.characters / encoding.bytes)
                last_idx = bisect_left(offsets, end) - 1
                yield kind, line.start(), _PADDING.match(
                    text, lines[last_idx].start() + end - offsets[last_idx]
                ).end()


def _find_spans(text: str) -> list[Span]:
    kinds = PATTERN_KINDS + CONFIRMED_KINDS
    key_spans = (
        span
        for encoding in _ENCODINGS
        for span in _find_private_key_spans(text, encoding)
    )
    spans = [*_find_pattern_spans(text), *key_spans, *_find_jwt_spans(text)]
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, _ANY_CANDIDATE).to_pylist()
    return [
        _find_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of the secrets in each document's full text.

    Regexes match assignments to names such as password (``assign``, from the name to the end of the value),
    access key ids (``access``) and long hexadecimal strings (``hex``). Other base64 or hexadecimal data is
    reported only if it decodes to a private key (``der``, ``openssh``, ``openpgp``), the contents of a key file
    (``pem``) or a signed token (``jwt``). Positions are zero-based code point offsets, and ends are exclusive.
    Spans of different kinds may overlap; they are sorted by start, then by kind in the order listed here.

    Returns one row per input row without a shuffle. Null or empty text has no spans, null ids are preserved,
    and other columns are ignored.
    """
    spans_schema = "spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: {"spans": _find_spans_batch(texts)},
        spans_schema,
    )


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Return ``doc_id`` and ``text`` with all ``find_secrets`` spans replaced by ``mask``. Null text becomes empty."""

    def redact(text: str, spans: list[Span]) -> str:
        segments, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]])

    def redact_batch(texts: pa.Array) -> dict:
        return {"text": list(map(redact, texts.to_pylist(), _find_spans_batch(texts)))}

    return map_texts(docs.select("doc_id", "text"), redact_batch, "text string")
