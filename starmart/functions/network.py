"""IPv4 text to number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_PATTERN = r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$"
WHITE_SPACE = " \t\n\r\f\u000b"


def ipv4_number(ip) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted IPv4 address, else NULL.

    Surrounding white space is ignored. IPv6, 'unknown' and octets above 255
    give NULL. The text is matched once and folded octet by octet, so the
    expression evaluates one regular expression per row.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    text = F.trim(ip, F.lit(WHITE_SPACE))
    octets = F.split(F.when(text.rlike(IPV4_PATTERN), text), r"\.")
    return F.aggregate(octets, F.lit(0).cast("long"),
                       lambda acc, x: F.when(x.cast("long") <= 255, acc * 256 + x.cast("long")))
