"""IPv4 text validation and conversion to an unsigned 32-bit value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_FIRST_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[1-9])"
# Four dot-separated decimal octets without leading zeros, the first 1-255.
IPV4_PATTERN = rf"^{_FIRST_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_valid_ipv4(ip: Column) -> Column:
    return F.coalesce(ip.rlike(IPV4_PATTERN), F.lit(False))


def ipv4_to_long(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid address, else NULL."""
    parts = F.split(ip, r"\.", -1)
    value = (F.get(parts, 0).cast("long") * 16777216
             + F.get(parts, 1).cast("long") * 65536
             + F.get(parts, 2).cast("long") * 256
             + F.get(parts, 3).cast("long"))
    return F.when(is_valid_ipv4(ip), value)
