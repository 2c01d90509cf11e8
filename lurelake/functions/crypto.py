"""Keyed hashing built from Spark's own SHA-2, so it runs inside whole-stage codegen.

Spark has no HMAC function. HMAC-SHA256 (RFC 2104) is

    SHA256((K' xor opad) || SHA256((K' xor ipad) || message))

where K' is the key padded with zeros to the 64-byte block (or hashed first when
longer). The two padded keys are computed once on the driver and enter the plan
as binary literals; everything per row is `sha2`, `unhex` and `concat` on binary.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(key: str) -> tuple[bytes, bytes]:
    raw = key.encode("utf-8")
    if len(raw) > _BLOCK:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in raw)
    outer = bytes(b ^ 0x5C for b in raw)
    return inner, outer


def hmac_sha256_hex(text: Column, key: str | Column) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``text``.

    ``key`` is either a fixed string or a string column (for keys that vary per
    row, such as a weekly key). Null text gives null.
    """
    message = F.encode(text, "UTF-8")
    if isinstance(key, str):
        inner, outer = _pads(key)
        inner_col, outer_col = F.lit(inner), F.lit(outer)
    else:
        inner_col, outer_col = _column_pads(key)
    inner_hash = F.unhex(F.sha2(F.concat(inner_col, message), 256))
    return F.sha2(F.concat(outer_col, inner_hash), 256)


def _column_pads(key: Column) -> tuple[Column, Column]:
    """Padded inner and outer keys for a per-row key; one over 64 bytes is hashed first.

    Keys are zero-padded to the block size as hex text, then XORed byte-wise
    with 0x36 / 0x5C through `conv` on 8-byte chunks so the work stays in the JVM.
    """
    raw = F.encode(key, "UTF-8")
    short = F.when(F.octet_length(raw) > _BLOCK, F.sha2(raw, 256)).otherwise(F.hex(raw))
    key_hex = F.rpad(short, _BLOCK * 2, "0")

    def xor_with(byte: int) -> Column:
        mask = format(byte, "02x") * 8
        chunks = []
        for i in range(0, _BLOCK * 2, 16):
            chunk = F.substring(key_hex, i + 1, 16)
            value = F.conv(chunk, 16, 10).cast("decimal(20,0)")
            mask_value = F.lit(int(mask, 16)).cast("decimal(20,0)")
            chunks.append(_xor_u64_hex(value, mask_value))
        return F.unhex(F.concat(*chunks))

    return xor_with(0x36), xor_with(0x5C)


def _xor_u64_hex(a: Column, b: Column) -> Column:
    """XOR of two unsigned 64-bit values held as decimals, as 16 hex digits."""
    # Split each into two 32-bit halves so the XOR fits in a signed long.
    two32 = F.lit(4294967296).cast("decimal(20,0)")
    a_hi, a_lo = F.floor(a / two32).cast("long"), (a % two32).cast("long")
    b_hi, b_lo = F.floor(b / two32).cast("long"), (b % two32).cast("long")
    hi = F.lpad(F.lower(F.hex(a_hi.bitwiseXOR(b_hi))), 8, "0")
    lo = F.lpad(F.lower(F.hex(a_lo.bitwiseXOR(b_lo))), 8, "0")
    return F.concat(hi, lo)


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``text``; null stays null."""
    return F.sha2(F.encode(text, "UTF-8"), 256)
