"""Detect private keys and signed tokens by validating the structure of their encodings."""

import base64
import json
import re

# The shortest supported private key is an Ed25519 key in PKCS #8.
MIN_KEY_BYTES = 48

_SEQUENCE, _CONSTRUCTED = 0x30, 0x20
_MAX_NESTING_DEPTH = 8
# DER tags: integer, bit string, octet string and object identifier. Any other primitive element maps to "x".
_DER_TAG_SYMBOLS = {0x02: "i", 0x03: "b", 0x04: "s", 0x06: "o"}
# Private key layouts. Parentheses denote a sequence and square brackets an optional element.
_PRIVATE_KEY_LAYOUT_PATTERN = re.compile(
    r"""\( v i{8} (\(.*\))? \)              # RSA, RFC 8017
      | \( v i{5} \)                        # DSA
      | \( v s (\[.*\])? \)                 # elliptic curve, RFC 5915
      | \( v \(o.*\) s (\[.*\])? x? \)      # any algorithm, RFC 5958
      | \( \(o\(.+\)\) s \)                 # the same, encrypted""",
    re.VERBOSE,
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PEM_PATTERN = re.compile(
    rb"-----BEGIN [A-Z0-9 -]{1,40}-----([A-Za-z0-9+/\s]++)[=\s]*+-----END [A-Z0-9 -]{1,40}-----\s*+"
)
# OpenPGP packet tags (RFC 4880): the secret key, and the signatures, subkeys and user IDs that follow it.
_SECRET_KEY_PACKET = 5
_FOLLOWING_PACKETS = (2, 7, 12, 13, 14, 17)
# Number of public multiprecision integers (MPIs) in RSA, DSA, ECDSA and EdDSA keys. The last two start with a curve OID.
_PUBLIC_NUMBERS = {1: 2, 17: 4, 19: 1, 22: 1}
_WITH_CURVE = (19, 22)
# The S2K usage byte after the MPIs marks the secret key data as unencrypted, or encrypted in one of three ways.
_OPENPGP_S2K_USAGES = (0, 253, 254, 255)
# Valid signature lengths in bytes for each algorithm in RFC 7518 and RFC 8037.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode unpadded standard or URL-safe Base64, dropping a trailing character that cannot complete a byte."""
    return base64.urlsafe_b64decode(text[: len(text) - (len(text) % 4 == 1)] + "==")


def decode_hex(text: str) -> bytes:
    """Decode a hex string, dropping an unpaired trailing digit."""
    return bytes.fromhex(text[: len(text) // 2 * 2])


def _parse_der_element(
    data: memoryview, offset: int, limit: int, depth: int = 0
) -> tuple[str, int]:
    """Return the layout and end offset of the DER element at ``offset``. Nested lengths must add up exactly."""
    if offset + 2 > limit or depth > _MAX_NESTING_DEPTH:
        raise ValueError("no room for an element")
    tag = data[offset]
    length = data[offset + 1]
    offset = offset + 2
    if length >= 0x80:
        length, offset = (
            int.from_bytes(data[offset : offset + length - 0x80]),
            offset + length - 0x80,
        )
    end = offset + length
    if end > limit:
        raise ValueError("an element is longer than the one around it")
    if not tag & _CONSTRUCTED:
        is_version = (
            _DER_TAG_SYMBOLS.get(tag) == "i"
            and length == 1
            and data[offset] <= 1
            and depth == 1
        )
        return "v" if is_version else _DER_TAG_SYMBOLS.get(tag, "x"), end
    child_layouts = []
    while offset < end:
        child_layout, offset = _parse_der_element(data, offset, end, depth + 1)
        child_layouts.append(child_layout)
    return ("({})" if tag == _SEQUENCE else "[{}]").format("".join(child_layouts)), end


def _find_openssh_end(data: memoryview) -> int:
    """Return the offset after the cipher, KDF, KDF options, key count, public key and private section."""

    def skip_fields(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("a field is longer than the data")
        return offset

    offset = skip_fields(len(_OPENSSH_MAGIC), 3)
    if int.from_bytes(data[offset : offset + 4]) != 1:
        raise ValueError("a key file holds one key")
    return skip_fields(offset + 4, 2)


def _parse_openpgp_packet(data: memoryview, offset: int) -> tuple[int, int, int]:
    """Return the tag, body start and body end of the packet at ``offset``. The tag is 0 if invalid or truncated."""
    if offset + 3 > len(data) or data[offset] < 0x80:
        return 0, offset, offset
    tag_byte = data[offset]
    length_byte = data[offset + 1]
    if tag_byte < 0xC0:
        tag = tag_byte >> 2 & 0x0F
        start = offset + 1 + 2 ** (tag_byte & 3)
        length = int.from_bytes(data[offset + 1 : start])
    elif length_byte < 192:
        tag = tag_byte & 0x3F
        start = offset + 2
        length = length_byte
    elif length_byte < 224:
        tag = tag_byte & 0x3F
        start = offset + 3
        length = (length_byte - 192) * 256 + data[offset + 2] + 192
    else:
        tag = tag_byte & 0x3F
        start = offset + 6
        length = int.from_bytes(data[offset + 2 : offset + 6])
    return (
        (tag, start, start + length)
        if start + length <= len(data)
        else (0, offset, offset)
    )


def _find_openpgp_end(data: memoryview) -> int:
    """Return the end offset of a version 4 secret key and its trailing packets, validating public MPI bit lengths."""
    _, start, end = _parse_openpgp_packet(data, 0)
    body = data[start:end]
    if len(body) < 7 or body[0] != 4 or body[5] not in _PUBLIC_NUMBERS:
        raise ValueError("an unknown version or algorithm")
    offset = 7 + body[6] if body[5] in _WITH_CURVE else 6
    for _ in range(_PUBLIC_NUMBERS[body[5]]):
        bits = int.from_bytes(body[offset : offset + 2])
        mpi = body[offset + 2 : offset + 2 + (bits + 7) // 8]
        if not bits or int.from_bytes(mpi).bit_length() != bits:
            raise ValueError("a number lacks its declared length")
        offset += 2 + len(mpi)
    if offset >= len(body) or body[offset] not in _OPENPGP_S2K_USAGES:
        raise ValueError("no secret part follows")
    while (next_packet := _parse_openpgp_packet(data, end))[0] in _FOLLOWING_PACKETS:
        end = next_packet[2]
    return end


def detect_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the format and length of the private key at the start of ``data``, or None.

    Certificates and public keys do not match.
    """
    try:
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
            return "openssh", _find_openssh_end(data)
        if _parse_openpgp_packet(data, 0)[0] == _SECRET_KEY_PACKET:
            return "openpgp", _find_openpgp_end(data)
        layout, end = _parse_der_element(data, 0, len(data))
    except ValueError:
        return None
    return (
        ("der", end)
        if end >= MIN_KEY_BYTES and _PRIVATE_KEY_LAYOUT_PATTERN.fullmatch(layout)
        else None
    )


def detect_pem_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the format and length of the PEM private key at the start of ``data``, or None.

    This covers deployment manifests, which encode the PEM text a second time.
    """
    pem_match = _PEM_PATTERN.match(data)
    if pem_match and detect_private_key(
        memoryview(decode_base64("".join(pem_match[1].decode().split())))
    ):
        return "pem", pem_match.end()
    return None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Return whether the JWT header is a JSON object whose ``alg`` is consistent with the signature length."""
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
        return (
            len(payload) % 4 != 1
            and len(decode_base64(signature)) in _SIGNATURE_BYTES[algorithm]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
