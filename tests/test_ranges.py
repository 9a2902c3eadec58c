"""The bucketed range lookup against a brute-force scan of the ranges."""

from starmart.functions.network import ipv4_number
from starmart.operators.ranges import locate_ips


def _number(ip: str):
    parts = ip.strip(" \t").split(".")
    if len(parts) != 4 or not all(p.isdigit() and 1 <= len(p) <= 3 for p in parts):
        return None
    octets = [int(p) for p in parts]
    if any(o > 255 for o in octets):
        return None
    return octets[0] * 2**24 + octets[1] * 2**16 + octets[2] * 2**8 + octets[3]


def test_locate_matches_brute_force(spark):
    # Made-up ranges: one spanning several /16 blocks, two touching ranges, a gap.
    ranges = [(_number("1.0.0.0"), _number("1.3.255.255"), "AA"),
              (_number("5.5.5.0"), _number("5.5.5.127"), "BB"),
              (_number("5.5.5.128"), _number("5.5.6.10"), "CC"),
              (_number("200.0.0.0"), _number("200.0.0.0"), "DD")]
    ips = ["1.0.0.0", "1.3.255.255", "1.4.0.0", "0.255.255.255", "5.5.5.127", "5.5.5.128", "5.5.6.10",
           "5.5.6.11", "200.0.0.0", " 200.0.0.0\t", "256.1.1.1", "unknown", "::1", "10.0.0.1", "1.2.3",
           "01.002.3.4", None]
    hits = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "weblog_id long, client_ip string")
    table = spark.createDataFrame(ranges, "start_ip long, end_ip long, country string")
    got = {r.weblog_id: (r.ip_number, r.country) for r in locate_ips(hits, table).collect()}
    for i, ip in enumerate(ips):
        n = _number(ip) if ip is not None else None
        country = next((c for s, e, c in ranges if n is not None and s <= n <= e), None)
        assert got[i] == (n, country), (ip, got[i], (n, country))


def test_ipv4_number_expression(spark):
    df = spark.createDataFrame([("192.0.2.1",), ("255.255.255.255",), ("1.2.3.256",)], "ip string")
    assert [r.n for r in df.select(ipv4_number("ip").alias("n")).collect()] == [3221225985, 4294967295, None]
