"""Lines and payloads made up to fool or stall the readers, patterns and signatures."""

import re

import pytest
from pyspark.sql import functions as F
from lurelake.operators import signatures as S
from lurelake.sources import logs
from lurelake.sources.tables import read_table

LINE = '{"eventid":"cowrie.login.failed","timestamp":"2026-03-02T00:00:00Z","session":"a"}'


@pytest.mark.parametrize("after", ["] junk", "]", ",", ' {"eventid":"x"}', ',"end":1', "}", ' "'])
def test_a_line_with_more_than_one_object_is_set_aside(spark, after):
    lines = spark.createDataFrame([("f", 1, LINE + after), ("f", 2, f" {LINE} ")], "log_file string, line_no long, line string")
    assert [r.line_no for r in logs.parse_session_log(lines).collect()] == [2]
    assert [r.line_no for r in logs.session_log_quarantine(lines).collect()] == [1]


# A start that a signature looks for, again and again, without the end that it needs.
STARTS = ["root ", "admin", "/cgi-bin/", "/cgi-bin/wget ", "../", "%2e%2e%2f", "loic", "() { ", "()  ", "()\n", "DESCRIBE rtsp://x ", ";", "() {;",
          "User-Agent: ", "M-SEARCH", "\n", " "]


def test_signatures_take_linear_time_on_long_payloads(spark, sf001):
    traffic = read_table(spark, sf001, "traffic")
    sample = traffic.where("app_proto = 'http'").limit(1)
    long = spark.createDataFrame([(k, start * (1_000_000 // len(start))) for k, start in enumerate(STARTS)], "record_id long, text string")
    text = F.col("text")
    ports = F.explode(F.array(*map(F.lit, (22, 23, 80, 445, 554, 1900, 2323))))
    rows = long.crossJoin(sample.drop("record_id")).withColumn("dest_port", ports).withColumns({
        "payload": F.concat(F.lit("root () { DESCRIBE "), text).cast("binary"), "http_uri": F.concat(F.lit("../.sh php;/cgi-bin/"), text),
        "http_header": F.concat(F.lit("User-Agent: () { "), text), "http_method": F.lit("GET"), "established": F.lit(True),
    }).select(*traffic.columns)
    tcp = S.rule_hits(rows.withColumn("proto", F.lit("tcp")), S.PACK_A + S.PACK_B)
    assert tcp.count() > 0


@pytest.mark.parametrize("first, second, text", [
    ("root|admin", "admin|12345", "root\nadmin"), ("root|admin", "admin|12345", "xrootadmin"), ("root|admin", "admin|12345", "admin"),
    ("root|admin", "admin|12345", "ADMIN x 12345"), ("root|admin", "admin|12345", "12345 root"), ("root|admin", "x", "a\rroot\rx"),
])
def test_two_texts_in_order_on_a_line(spark, first, second, text):
    row = spark.createDataFrame([(text,)], "t string").select(S._followed(F.col("t"), first, second)).first()
    assert row[0] == bool(re.search(f"(?i)(?:{first}).*(?:{second})", text))


@pytest.mark.parametrize("text", ["() { :;};", "()\n { a; }", "() \n\n{;}", "() { a }", "() {\n;}", "()x{;}", "() { ; \n }", "() {} ()\n{;}"])
def test_function_definitions(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(S._function_definition(F.col("t"))).first()
    assert row[0] == bool(re.search(r"\(\)\s*\{.*;\s*\}", text))
