"""IPv4 text handling as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The decoy network: addresses inside it are "home", all others "external".
HOME_NET = "172.20.0.0/24"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_DOTTED = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"
_LINE_ENDS = "\n\r\u0085\u2028\u2029"  # the pattern's end allows for one


def ipv4_to_long(text: Column) -> Column:
    """Dotted IPv4 text to its 32-bit value as a long; anything else is null.

    Octets must be 0-255; IPv6, blanks and host names give null.
    """
    digits = F.rtrim(text, F.lit(_LINE_ENDS))
    octets = [F.split_part(digits, F.lit("."), F.lit(i)).cast("long") for i in range(1, 5)]
    value = (octets[0] * 16777216) + (octets[1] * 65536) + (octets[2] * 256) + octets[3]
    return F.when(text.rlike(_DOTTED), value)


def cidr_bounds(cidr: str) -> tuple[int, int]:
    """Inclusive integer bounds of an IPv4 CIDR block."""
    base, bits = cidr.split("/")
    parts = [int(p) for p in base.split(".")]
    start = (parts[0] << 24) | (parts[1] << 16) | (parts[2] << 8) | parts[3]
    size = 1 << (32 - int(bits))
    start &= ~(size - 1) & 0xFFFFFFFF
    return start, start + size - 1


def in_network(text: Column, cidr: str = HOME_NET) -> Column:
    """True when the address text is IPv4 inside ``cidr``; false for any other text.

    Null text stays null, so a filter on it drops the row.
    """
    lo, hi = cidr_bounds(cidr)
    value = ipv4_to_long(text)
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(value.between(lo, hi), F.lit(False))
    )


def is_home(text: Column) -> Column:
    return in_network(text, HOME_NET)


def is_external(text: Column) -> Column:
    """Every non-null address outside the home network, IPv6 included."""
    return ~in_network(text, HOME_NET)
