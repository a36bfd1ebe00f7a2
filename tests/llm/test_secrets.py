"""Test secret scanning. All credentials here are fake: keys are structurally valid but contain random bytes."""

import base64
import json
import random
import re
import textwrap

import pytest

from cartlake.llm.secrets import (
    CONFIRMED_KINDS,
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support import assert_rows, collect_rows

noise = random.Random(10).randbytes


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def token(header: object, signature_bytes: int) -> str:
    parts = json.dumps(header).encode(), b'{"sub": "nobody"}', noise(signature_bytes)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def fields(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def key_file(key: bytes) -> bytes:
    return f"-----BEGIN MADE-UP KEY-----\n{textwrap.fill(b64(key), 64)}\n-----END MADE-UP KEY-----\n".encode()


def numbers(*parts: bytes) -> bytes:
    return b"".join(
        int.from_bytes(part).bit_length().to_bytes(2) + part for part in parts
    )


def packet(tag: int, body: bytes) -> bytes:
    length = (
        bytes([len(body)])
        if len(body) < 192
        else (len(body) - 192 + 192 * 256).to_bytes(2)
    )
    return bytes([0xC0 | tag]) + length + body


def old_packet(tag: int, body: bytes) -> bytes:
    return bytes([0x81 | tag << 2]) + len(body).to_bytes(2) + body


ALGORITHM = der(0x30, der(6, b"\x2b\x65\x70"))
RSA = der(0x30, der(2, b"\0"), *(der(2, noise(64)) for _ in range(8)))
CURVE = der(
    0x30,
    der(2, b"\1"),
    der(4, noise(32)),
    der(0xA0, der(6, noise(8))),
    der(0xA1, der(3, noise(66))),
)
WRAPPED = der(0x30, der(2, b"\0"), ALGORITHM, der(4, der(4, noise(32))))
ENCRYPTED = der(
    0x30,
    der(0x30, der(6, noise(9)), der(0x30, der(4, noise(8)), der(2, b"\x08\0"))),
    der(4, noise(80)),
)
OPENSSH = (
    b"openssh-key-v1\0"
    + fields(b"none", b"none", b"")
    + (1).to_bytes(4)
    + fields(noise(51), noise(136))
)
PGP_RSA = (
    b"\4"
    + noise(4)
    + b"\1"
    + numbers(b"\xff" + noise(255), b"\1\0\1")
    + b"\xfe"
    + noise(200)
)
PGP_CURVE = (
    b"\4"
    + noise(4)
    + b"\x16\x09"
    + noise(9)
    + numbers(b"\x40" + noise(32))
    + b"\0"
    + noise(36)
)
KEY_RING = (
    packet(5, PGP_RSA)
    + packet(13, b"Nobody")
    + packet(2, noise(300))
    + packet(7, PGP_CURVE)
)

# Each case is (kind, prefix, secret, suffix).
CONFIRMED = {
    "armoured": (
        "der",
        "-----BEGIN MADE-UP KEY-----\n",
        textwrap.fill(b64(RSA), 64),
        "\n-----END MADE-UP KEY-----",
    ),
    "escaped in JSON": (
        "der",
        r'{"key": "KEY-----\n',
        r"\n".join(textwrap.wrap(b64(CURVE), 64)),
        r'\n-----END"}',
    ),
    "followed by a word": ("der", "😀 é ", b64(WRAPPED), " and more"),
    "after other data": ("der", b64(noise(30)) + "\n", b64(WRAPPED), ""),
    "encrypted": ("der", "key=", b64(ENCRYPTED), ""),
    "hexadecimal": ("der", "0x", WRAPPED.hex().upper(), ";"),
    "indented": (
        "openssh",
        "key: |\n  ",
        "\r\n  ".join(textwrap.wrap(b64(OPENSSH), 70)),
        "\nnext: 1",
    ),
    "key ring": (
        "openpgp",
        "KEY BLOCK-----\n\n",
        textwrap.fill(b64(KEY_RING), 64),
        "\n=abcd\n-----END",
    ),
    "old packet format": ("openpgp", "", b64(old_packet(5, PGP_CURVE)), " and more"),
    "key file encoded again": ("pem", "tls.key: ", b64(key_file(CURVE)), "\ntype: tls"),
    "keyed token": (
        "jwt",
        "Bearer ",
        token({"alg": "HS256", "typ": "JWT"}, 32),
        ". Next",
    ),
    "signed token": ("jwt", "t=", token({"alg": "RS256", "kid": "1"}, 256), "&x"),
}
FALSE_POSITIVES = {
    "noise": b64(noise(300)),
    "public key": b64(der(0x30, ALGORITHM, der(3, noise(66)))),
    "cut off": b64(RSA[:-9]),
    "inner length too long": b64(RSA[:8] + b"\x7f" + RSA[9:]),
    "cut-off container": b64(OPENSSH[:-9]),
    "public key ring": b64(packet(6, PGP_RSA) + packet(13, b"Nobody")),
    "cut-off packet": b64(packet(5, PGP_RSA)[:-9]),
    "number shorter than declared": b64(packet(5, PGP_RSA[:8] + b"\1" + PGP_RSA[9:])),
    "file of a public key": b64(key_file(der(0x30, ALGORITHM, der(3, noise(66))))),
    "endless nesting": b64(
        b"".join(bytes([0x30, length]) for length in range(126, -2, -2))
    ),
    "wrong signature length": token({"alg": "HS512", "typ": "JWT"}, 32),
    "no algorithm": token({"typ": "JWT", "kid": "12"}, 32),
    "odd algorithm": token({"alg": ["HS256"]}, 32),
    "very long runs": "A" * 3_000_000
    + " "
    + "ey" * 500_000
    + " "
    + ("M" * 30 + " ") * 30_000,
}


@pytest.fixture(scope="module")
def confirmed(spark):
    texts = {
        name: "".join(case[1:]) for name, case in CONFIRMED.items()
    } | FALSE_POSITIVES
    spans = dict(
        collect_rows(find_secrets(make_corpus(spark, enumerate(texts.values()))))
    )
    return {
        name: [s for s in spans[i] if s["kind"] in CONFIRMED_KINDS]
        for i, name in enumerate(texts)
    }


@pytest.mark.parametrize("name", CONFIRMED)
def test_keys_and_tokens_are_confirmed_with_exact_spans(confirmed, name):
    kind, prefix, secret, _ = CONFIRMED[name]
    assert confirmed[name] == [
        {"kind": kind, "start": len(prefix), "end": len(prefix + secret)}
    ]


@pytest.mark.parametrize("name", FALSE_POSITIVES)
def test_false_positives_are_not_confirmed(confirmed, name):
    assert confirmed[name] == []


def reference_spans(text: str) -> list[dict]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = zip(
        PATTERN_KINDS,
        (assignment_pattern, "AKIA[A-Z0-9]+", "[0-9a-f]+"),
        (2, 0, 0),
        (6, 20, 24),
    )
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_pattern_spans_match_regex_reference(spark):
    rng = random.Random(11)
    parts = [
        "ToKen",
        "toKen",
        "api_key",
        "secret=",
        " = ",
        ":",
        "'",
        "\t",
        "😀",
        "AKIA",
        "Q7" * 4,
        "0a" * 6,
        "ab",
    ]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=25)) for _ in range(500))]
    rows = [*enumerate(texts), *[(None, texts[-1])] * 2]
    expected = [(doc_id, reference_spans(text or "")) for doc_id, text in rows]
    assert {span["kind"] for _, spans in expected for span in spans} == set(
        PATTERN_KINDS
    )
    assert_rows(find_secrets(make_corpus(spark, rows)), expected)


def test_redaction_merges_overlapping_spans(spark):
    docs = make_corpus(
        spark,
        [(1, f"é token: {'ab' * 12}, then {b64(WRAPPED)}."), (2, "clean"), (3, None)],
    )
    assert_rows(redact_secrets(docs, "#"), [(1, "é #, then #."), (2, "clean"), (3, "")])
