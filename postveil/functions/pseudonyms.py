"""HMAC-based pseudonymization."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from postveil.functions.sql import let_expr

PSEUDONYM_DIGITS = 32

# The block size of SHA-256 and the two pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def require_key(key: str) -> None:
    """Raise ValueError if the key is missing: without a secret, anyone could compute a name's pseudonym."""
    if not key:
        raise ValueError("a pseudonym key is required")


def keyed_pseudonym(value: Column, key: str) -> Column:
    """Return the first 32 hex digits of the HMAC-SHA-256 of ``value`` cast to string, or null for null input."""
    require_key(key)
    key_bytes = key.encode()
    if len(key_bytes) > _BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    key_block = key_bytes.ljust(_BLOCK_BYTES, b"\0")
    return let_expr(
        message=value.cast("string").cast("binary"),
        # Use an array to hide the key: query plans and event logs print binary literals, but not constant array elements.
        padded=F.array(
            *[
                F.lit(bytes(byte ^ pad for byte in key_block))
                for pad in (_INNER_PAD, _OUTER_PAD)
            ]
        ),
        result=f"left(sha2(padded[1] || unhex(sha2(padded[0] || message, 256)), 256), {PSEUDONYM_DIGITS})",
    )
