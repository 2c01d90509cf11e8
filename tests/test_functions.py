import hashlib
import hmac

from pyspark.sql import functions as F

from lurelake.functions.crypto import hmac_sha256_hex, sha256_hex
from lurelake.functions.net import in_network, ipv4_to_long
from lurelake.functions.timefmt import readable_quantity, readable_size

# Made-up inputs for the test: addresses, odd text and a non-address.
ADDRESSES = ["10.1.2.3", " 10.1.2.3", "2001:db8::1", "", "not-an-address", "ÿé中", "10.0.0.256"]


def test_hmac_matches_python_for_fixed_and_per_row_keys(spark):
    rows = [(a, f"2026-W{i:02d}-wk-secret-7") for i, a in enumerate(ADDRESSES)]
    df = spark.createDataFrame(rows, "a string, k string")
    got = df.select(
        hmac_sha256_hex(F.col("a"), "decoy-lab-pseudonym-key-01").alias("fixed"),
        hmac_sha256_hex(F.col("a"), F.col("k")).alias("weekly"),
        sha256_hex(F.col("a")).alias("plain"),
    ).collect()
    for (a, k), row in zip(rows, got):
        assert row.fixed == hmac.new(b"decoy-lab-pseudonym-key-01", a.encode(), hashlib.sha256).hexdigest()
        assert row.weekly == hmac.new(k.encode(), a.encode(), hashlib.sha256).hexdigest()
        assert row.plain == hashlib.sha256(a.encode()).hexdigest()


def test_long_key_is_hashed_first(spark):
    key = "k" * 100
    got = spark.createDataFrame([("10.0.0.1",)], "a string").select(hmac_sha256_hex(F.col("a"), key)).first()[0]
    assert got == hmac.new(key.encode(), b"10.0.0.1", hashlib.sha256).hexdigest()


def test_ipv4_octets_of_any_length(spark):
    texts = {"001.02.3.255": 16909311, "199.200.249.250": 3351837178, "1.2.3.4\n": 16909060, "1.2.3.4\u2028": 16909060,
             "1.2.3.4\n\n": None, "1.2.3": None, "1.2.3.4.5": None, "300.1.1.1": None, "1.1.1.0001": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "a string").select("a", ipv4_to_long(F.col("a")).alias("v")).collect()
    assert {r.a: r.v for r in rows} == texts


def test_ipv4_parsing_and_home_network(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES + ["172.20.0.10", "172.20.1.10", None]], "a string")
    got = df.select("a", ipv4_to_long(F.col("a")).alias("v"), in_network(F.col("a"), "172.20.0.0/24").alias("h")).collect()
    values = {r.a: (r.v, r.h) for r in got}
    assert values["10.1.2.3"] == (167838211, False)
    assert values[" 10.1.2.3"] == (None, False)
    assert values["10.0.0.256"] == (None, False)
    assert values["2001:db8::1"] == (None, False)
    assert values["172.20.0.10"][1] is True
    assert values["172.20.1.10"][1] is False
    assert values[None] == (None, None)


def test_readable_formats(spark):
    df = spark.createDataFrame([(40,), (999,), (3355,), (1_000_000,), (2_500_000_000,)], "n long")
    got = [r[0] for r in df.select(readable_quantity(F.col("n"))).collect()]
    assert got == ["40.00", "999.00", "3.36 thousand", "1.00 million", "2.50 billion"]
    df = spark.createDataFrame([(512,), (1536,), (3 * 1024 ** 2,), (5 * 1024 ** 3,)], "n long")
    got = [r[0] for r in df.select(readable_size(F.col("n"))).collect()]
    assert got == ["512.00 B", "1.50 KiB", "3.00 MiB", "5.00 GiB"]
