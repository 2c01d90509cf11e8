"""Made-up traffic for each signature: records that it must report, at its rate, and near misses that it must not."""

import datetime as dt

import pytest

from lurelake.operators import signatures as S
from lurelake.sources.tables import read_table

BASE = {"proto": "tcp", "dest_ip": "172.20.0.10", "to_server": True, "established": True, "tcp_flags": "PA", "payload": b""}
GET = {"app_proto": "http", "dest_port": 80, "http_method": "GET", "http_uri": "/", "http_header": ""}
OUTBOUND = {"src_ip": "172.20.0.10", "dest_ip": "203.0.113.9"}
MODBUS = b"\x00\x01\x00\x00\x00\x00\x01\x03"
SMB = b"\x00\x00\x00\x54\xffSMB"


def port(number, payload=b"", **more):
    return {"dest_port": number, "payload": payload, **more}


def get(uri="/", **more):
    return GET | {"http_uri": uri} | more


# Signature: (rate clause, its count, a record that matches, changes that each make it a near miss).
EXAMPLES = {
    2000001: ("threshold", 3, port(23, b"login: ROOT\r\nuser vizxv"), [
        {"payload": b"root\nuser\nvizxv"}, {"payload": b" " * 17 + b"root user vizxv"}, {"dest_port": 2323}, {"established": False}]),
    2000004: ("threshold", 5, port(2323, b"Admin" + b"." * 45 + b"LOGIN"), [
        {"payload": b"admin" + b"." * 46 + b"login"}, {"dest_port": 23}, {"payload": b"login admin"}]),
    2000005: ("threshold", 15, port(22, app_proto="ssh", ssh_version="2.0"), [{"ssh_version": "1.99"}, {"ssh_version": None}, {"app_proto": "tcp"}]),
    2000006: ("threshold", 5, port(22, b"SSH-2.0 UBNT", app_proto="ssh"), [{"payload": b" SSH-2.0 ubnt"}, {"payload": b"SSH-2.0 x"}, {"app_proto": None}]),
    2000008: (None, 0, get("/cgi-bin/x?WGET http://h/a.SH"), [
        {"http_uri": "/cgi-bin/x?wgethttp://h/a.sh"}, {"http_uri": "/cgi-bin/x?wget http://h/a"}, {"http_uri": "/wget http://h/cgi-bin/a.sh"},
        {"http_method": "POST"}]),
    2000009: (None, 0, get("/a/%2E%2e%2fETC/passwd"), [{"http_uri": "/etc/passwd/../"}, {"http_uri": "/../etc/hosts"}, {"http_method": "HEAD"}]),
    2000010: (None, 0, get("/x.PHP?c=System  (id)"), [{"http_uri": "/x?c=system(id)"}, {"http_uri": "/x.php?c=system"}, {"http_uri": None}]),
    2000011: ("limit", 1, get(http_header="Host: a\r\nUser-Agent:  Masscan/1.0"), [
        {"http_header": "user-agent: masscan"}, {"http_header": "User-Agent: x masscan"}, {"http_header": None}]),
    2000013: ("threshold", 10, port(554, b"DESCRIBE rtsp://a\r\nauthorization: BASIC eA=="), [
        {"payload": b"xyzDESCRIBE\r\nAuthorization: Basic"}, {"payload": b"DESCRIBE\r\nAuthorization: Digest"}]),
    2000014: ("threshold", 5, port(1900, b"m-search * \r\nST: UPNP:rootdevice", proto="udp", established=False), [
        {"proto": "tcp"}, {"payload": b"M-SEARCH * ssdp:all"}, {"payload": b" " * 13 + b"M-SEARCH upnp:rootdevice"}]),
    2000015: (None, 0, port(5000, http_method="POST", http_body="<AddPortMapping WANIPConnection>"), [
        {"http_method": "GET"}, {"http_body": "<AddPortMapping>"}, {"http_body": "<addportmapping WANIPConnection>"}]),
    2000017: ("threshold", 10, port(502, MODBUS), [{"payload": b"\x00\x01\x00\x00\x00\x01\x01\x03"}, {"payload": b"\x00\x01\x00\x00\x00"}, {"dest_port": 503}]),
    2000018: ("threshold", 20, port(47808, b"\x81\x0a\x00\x11\x0c", proto="udp"), [{"payload": b"\x81\x0a\x00\x11\x0e"}, {"payload": b"\x81"}]),
    2000019: (None, 0, port(445, SMB + b"\x00" * 18 + b"\x01"), [{"payload": SMB + b"\x00" * 19}, {"payload": SMB + b"\x00" * 5 + b"x" + b"\x00" * 12 + b"\x01"}]),
    2000020: ("threshold", 10, port(445, SMB + b"s"), [{"payload": SMB + b"r"}, {"payload": b"12345" + SMB + b"s"}]),
    2000022: ("threshold", 5, GET | {"http_uri": "/x/ADMIN"} | port(80), [{"http_uri": "/adm"}, {"http_method": "POST"}]),
    2000023: ("limit", 1, get() | OUTBOUND, [{"http_method": "POST"}, {"dest_ip": "172.20.0.11"}, {"dest_port": 8080}]),
    2000024: ("threshold", 10, port(9999, tcp_flags="S") | OUTBOUND | {"dest_ip": "172.20.0.11"}, [{"tcp_flags": "SA"}, {"dest_ip": "203.0.113.9"}]),
    2000025: (None, 0, get("/SlowLoris/run.ELF"), [{"http_uri": "/run.elf?slowloris"}, {"http_uri": "/slowloris/elf"}]),
    5000002: (None, 0, port(23, b"12345ADMIN" + b"." * 45 + b"admin"), [
        {"payload": b"123456admin admin"}, {"payload": b"admin" + b"." * 46 + b"admin"}, {"payload": b"admin"}]),
    5000004: (None, 0, port(4321, b"\x00\x00 \n Mirai") | OUTBOUND, [{"payload": b"\x00 Mirai"}, {"payload": b"\x00\x00 mirai"}]),
    5000005: (None, 0, port(4321, b"WGET  x; wget http://203.0.113.9/a"), [
        {"payload": b"wget http://example.org/"}, {"payload": b"wget  http://203.0.113.9/a"}]),
    5000011: (None, 0, port(22, b"ROOT"), [{"payload": b"admin password"}, {"dest_port": 23}]),
    5000020: (None, 0, get(http_header="X: () {", payload=b"X: ()  { x; }"), [
        {"http_header": "X: (){"}, {"payload": b"() { x }"}, {"payload": b"() { x\n; }"}]),
    5000021: (None, 0, get("/../a", payload=b"GET /..%2Fa"), [{"http_uri": "/..%2fa"}, {"payload": b"GET /.."}]),
    5000022: (None, 0, get("/a;b", payload=b"GET /a$(b)"), [{"http_uri": "/a"}, {"payload": b"GET /a"}]),
    5000023: ("both", 5, get("/CGI-bin/a"), [{"http_uri": "/cgi-bin"}]),
    5000030: (None, 0, port(554, b"x" * 12 + b"DESCRIBE" + b"\n" * 1025), [
        {"payload": b"x" * 13 + b"DESCRIBE" + b"a" * 1025}, {"payload": b"DESCRIBE" + b"a" * 1024}]),
    5000031: ("detection_filter", 10, port(554, http_header="Authorization: x"), [{"http_header": "authorization: x"}, {"http_header": None}]),
    5000040: ("both", 10, port(1900, b"M-SEARCH *\r\nST: a", proto="udp"), [{"payload": b"M-SEARCH st: a"}, {"payload": b"x" * 13 + b"M-SEARCH ST:"}]),
    5000050: (None, 0, port(445, b"\x00\xffSMB r\n\x00\x00\x00\x00"), [{"payload": b"\x00\x00\xffSMB\x00\x00\x00\x00"}, {"payload": b"\xffSMB\x00\x00\x00"}]),
    5000060: (None, 0, port(502, b"\x00\x01"), [{"payload": b"\x00"}, {"payload": b"\x01\x00\x01"}]),
    5000061: (None, 0, port(502, b"\x00\x00\x00\x00\x00\x06\x00\x05"), [{"payload": b"\x00\x00\x00\x00\x00\x06\x05\x00"}]),
    5000101: (None, 0, get(http_header="User-Agent: Mozila", payload=b"user-agent: MOZILA/5"), [
        {"payload": b"User-Agent: Mozilla"}, {"http_header": "Host: a"}]),
}
# Which of a source's matches, counted from 1 in a window, each rate clause reports.
DUE = {
    None: lambda n, count: True, "threshold": lambda n, count: n % count == 0, "limit": lambda n, count: n <= count,
    "both": lambda n, count: n == count, "detection_filter": lambda n, count: n > count,
}


@pytest.fixture(scope="module")
def found(spark, sf001):
    """The records with their signature and whether they match, and the alerts of all signatures."""
    schema = read_table(spark, sf001, "traffic").schema
    records, meant = [], {}
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    for k, (sid, (_, count, match, misses)) in enumerate(EXAMPLES.items()):
        repeats = 2 * max(count, 1) + 1
        for case, change in enumerate([{}, *misses]):
            # Each case has an hour and, unless it comes from a decoy, a source of its own.
            record = BASE | {"src_ip": f"198.51.{k}.{case}"} | match | change
            for n in range(repeats):
                time = start + dt.timedelta(hours=10 * k + case, milliseconds=100 * n)
                meant[len(records)] = sid, case, n + 1
                records.append(record | {"record_id": len(records), "timestamp": time})
    traffic = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in records], schema)
    alerts = S.detect(traffic, S.PACK_A + S.PACK_B, None, "k")
    return meant, {(r.record_id, r.signature_id) for r in alerts.select("record_id", "signature_id").collect()}


@pytest.mark.parametrize("sid", EXAMPLES)
def test_signature_reports_its_examples_at_its_rate(found, sid):
    meant, alerts = found
    rate, count, _, misses = EXAMPLES[sid]
    own = {(case, n) for record, (s, case, n) in meant.items() if s == sid and (record, sid) in alerts}
    assert {n for case, n in own if case == 0} == {n for n in range(1, 2 * max(count, 1) + 2) if DUE[rate](n, count)}
    assert not {case for case, _ in own if case}, "near misses, counted from 1"
