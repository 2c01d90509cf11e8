"""IDS signatures as Spark column expressions over decoded traffic records.

A rule is a header test (protocol, direction, ports, flow, flags), payload
tests on the record's buffers, an optional per-source rate clause, and labels
(ATT&CK technique, class, priority). ``detect`` evaluates every enabled rule in
one projection over ``traffic``, explodes the matches, numbers the
rate-limited ones in anchored windows per (signature, source), drops
suppressed alerts, and attaches priorities and pseudonyms.

Payload bytes are decoded as ISO-8859-1 so one byte is one character; regex
tests use ``(?d)`` so that ``.`` stops only at ``\\n`` as in the rule language,
and ``(?s)`` for byte gaps. Offsets count from 0.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.functions.net import is_home
from lurelake.operators.anchored import anchored_windows, rate_filter
from lurelake.operators.enrich import bounded_broadcast
from lurelake.operators.normalize import pseudonym
from lurelake.session import materialize

# Class priorities; classes not listed get priority 3.
CLASS_PRIORITY = {
    "attempted-admin": 1,
    "trojan-activity": 1,
    "web-application-attack": 1,
    "attempted-user": 2,
    "attempted-recon": 2,
    "policy-violation": 3,
}

EXPLOIT_CLASSES = {"web-application-attack", "attempted-admin"}
EXPLOIT_TECHNIQUES = {"T1190", "T1210"}


@dataclass(frozen=True)
class Rule:
    sid: int
    name: str
    proto: str                      # tcp | udp | http | ssh
    src: str                        # E (external) | H (home)
    dst: str
    ports: tuple[int, ...] | None   # destination ports; None is any
    match: Callable[[], Column] | None = None  # payload tests beyond the header
    established: bool = False       # flow:to_server,established
    syn_only: bool = False          # flags:S
    rate: str | None = None         # threshold | limit | both | detection_filter
    count: int = 0
    seconds: int = 0
    technique: str = ""
    classtype: str = ""
    priority: int | None = None     # a rule's own priority overrides its class
    rev: int = 1
    pack: str = "A"
    enabled: bool = field(default=True)

    @property
    def effective_priority(self) -> int:
        return self.priority if self.priority is not None else CLASS_PRIORITY.get(self.classtype, 3)

    @property
    def is_exploit(self) -> bool:
        return self.classtype in EXPLOIT_CLASSES or self.technique in EXPLOIT_TECHNIQUES


# ------------------------------------------------------------------ buffers

def _pl() -> Column:
    """The payload as text, one character per byte (computed once per record)."""
    return F.col("_pl")


def _uri() -> Column:
    return F.col("http_uri")


def _hdr() -> Column:
    return F.col("http_header")


def _method(value: str) -> Column:
    return F.col("http_method") == value


def _bytes(offset: int, value: bytes) -> Column:
    """Payload bytes at ``offset`` equal ``value``."""
    return F.substring(F.col("payload"), offset + 1, len(value)) == F.lit(value)


def _rx(buffer: Column, pattern: str) -> Column:
    return buffer.rlike(pattern)


def _followed(buffer: Column, first: str, second: str) -> Column:
    """``first`` and after it ``second`` on one line, both without regard to case.

    Each line is searched once: only from the place where the earliest ``first`` ends.
    Trying every ``first`` would take the square of the payload's length.
    """
    return _rx(buffer, f"(?dim)^(?>.*?(?<=(?:{first}))).*(?:{second})")


def _function_definition(buffer: Column) -> Column:
    """``() {`` with any white space inside, and later on the line of its brace ``;`` and ``}``."""
    one_line = r"(?dm)^(?>.*?\(\)[^\S\n]*+\{).*;\s*\}"
    two_lines = r"(?d)\(\)[^\S\n]*+\n\s*+\{.*;\s*\}"
    return _rx(buffer, one_line) | _rx(buffer, two_lines)


def _has(buffer: Column, text: str) -> Column:
    return buffer.contains(text)


def _has_nocase(buffer: Column, text: str) -> Column:
    return buffer.rlike("(?si)" + _quote(text))


def _in_first(text: str, depth: int, nocase: bool = False, offset: int = 0) -> Column:
    """``text`` lies wholly within payload bytes ``offset`` .. ``offset + depth - 1``."""
    lead = depth - len(text)
    flags = "(?si)" if nocase else "(?s)"
    return _pl().rlike(f"{flags}^.{{{offset},{offset + lead}}}" + _quote(text))


def _quote(text: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + c if c in special else c for c in text)


# -------------------------------------------------------------------- pack A

# Usernames and passwords of the Telnet default-credential rule.
_TELNET_USERS = "root|admin|user|guest|support"
_TELNET_PASSWORDS = (
    "xc3511|vizxv|admin|default|12345|password|1234|666666|888888|54321|klv123|realtek|"
    "juantech|123456|7ujMko0admin"
)
# Usernames of the SSH common-username rule.
_SSH_USERS = "pi|ubnt|root|admin|user|guest|default|support|service|oracle|postgres|mysql"
# Loader binary extensions.
_LOADER_EXTENSIONS = "sh|mips|arm|x86|m68k|ppc|mpsl|sh4"
# PHP functions of the remote-execution rule.
_PHP_CALLS = "system|exec|shell_exec|passthru|eval|base64_decode|popen|proc_open"
# Scanner user agents.
_SCANNERS = "masscan|nmap|nikto|acunetix|sqlmap|metasploit|burp|w3af|zap|shodan|censys|binaryedge"
# Flooding tools.
_FLOOD_TOOLS = "loic|hoic|slowloris|hulk|goldeneye|ddos|flood"
# Ports of the mass-scan rule.
_SCAN_PORTS = (21, 22, 23, 25, 80, 110, 143, 443, 445, 502, 554, 1900, 2323, 3306, 5432, 8080, 8888)

PACK_A: list[Rule] = [
    Rule(2000001, "Telnet default credentials", "tcp", "E", "H", (23,), established=True,
         match=lambda: _in_first("root", 20, nocase=True)
         & _followed(_pl(), _TELNET_USERS, _TELNET_PASSWORDS),
         rate="threshold", count=3, seconds=60, technique="T1078.001", classtype="trojan-activity"),
    Rule(2000002, "Rapid Telnet SYN probing", "tcp", "E", "H", (23,), syn_only=True,
         rate="threshold", count=10, seconds=5, technique="T1595.001", classtype="attempted-recon"),
    Rule(2000003, "Loader binary download from a decoy", "tcp", "H", "E", (80,), established=True,
         match=lambda: _method("GET") & _has(_uri(), ".sh") & _has(_uri(), ".mips") & _has(_uri(), ".arm")
         & _rx(_uri(), rf"(?di)\.(?:{_LOADER_EXTENSIONS})$"),
         rate="limit", count=1, seconds=300, technique="T1071.001", classtype="trojan-activity"),
    Rule(2000004, "Telnet login on alternative ports", "tcp", "E", "H",
         (2323, 23231, 23232, 2332, 2333), established=True,
         match=lambda: _rx(_pl(), "(?si)admin.{0,45}login"),
         rate="threshold", count=5, seconds=60, technique="T1078.001", classtype="trojan-activity"),
    Rule(2000005, "SSH brute force, protocol 2.0", "ssh", "E", "H", (22,), established=True,
         match=lambda: F.col("ssh_version") == "2.0",
         rate="threshold", count=15, seconds=60, technique="T1110.001", classtype="attempted-user"),
    Rule(2000006, "SSH common device username", "ssh", "E", "H", (22,), established=True,
         match=lambda: _in_first("SSH-", 4) & _rx(_pl(), f"(?di)(?:{_SSH_USERS})"),
         rate="threshold", count=5, seconds=120, technique="T1078.001", classtype="attempted-user"),
    Rule(2000007, "Function-definition header injection", "http", "E", "H", (80,), established=True,
         match=lambda: _rx(_hdr(), r"(?s)\(\) \{.{0,8}:;") & _rx(_hdr(), r"(?d)\(\)\s*\{\s*:;"),
         technique="T1190", classtype="web-application-attack"),
    Rule(2000008, "CGI command injection with download", "http", "E", "H", (80,), established=True,
         match=lambda: _method("GET") & _followed(_uri(), "/cgi-bin/", r"(?:wget|curl|fetch)\s+http")
         & _has_nocase(_uri(), ".sh"),
         technique="T1059.004", classtype="web-application-attack"),
    Rule(2000009, "Directory traversal to system files", "http", "E", "H", (80,), established=True,
         match=lambda: _method("GET") & _followed(
             _uri(), r"\.\./|\.\.\\|%2e%2e%2f|%2e%2e%5c", r"etc/passwd|etc/shadow|boot\.ini|win\.ini"),
         technique="T1005", classtype="web-application-attack"),
    Rule(2000010, "PHP remote command execution", "http", "E", "H", (80,), established=True,
         match=lambda: _rx(_uri(), rf"(?di)(?:{_PHP_CALLS})(?:\s*)\(") & _has_nocase(_uri(), "php"),
         technique="T1059.004", classtype="web-application-attack"),
    Rule(2000011, "Scanner user agent", "http", "E", "H", (80,), established=True,
         match=lambda: _has(_hdr(), "User-Agent:") & _rx(_hdr(), rf"(?di)User-Agent:\s*(?:{_SCANNERS})"),
         rate="limit", count=1, seconds=300, technique="T1595.002", classtype="attempted-recon"),
    Rule(2000012, "RTSP URL with encoded NUL, space or parent step", "tcp", "E", "H", (554,),
         established=True,
         match=lambda: _in_first("DESCRIBE", 10)
         & _rx(_pl(), r"(?di)DESCRIBE\s+rtsp://[^\s]+(?:%00|%20|%2e%2e)"),
         technique="T1190", classtype="attempted-admin"),
    Rule(2000013, "RTSP basic-auth brute force", "tcp", "E", "H", (554,), established=True,
         match=lambda: _in_first("DESCRIBE", 10) & _has_nocase(_pl(), "Authorization: Basic"),
         rate="threshold", count=10, seconds=60, technique="T1110.001", classtype="attempted-user"),
    Rule(2000014, "UPnP root-device discovery", "udp", "E", "H", (1900,),
         match=lambda: _in_first("M-SEARCH", 20, nocase=True) & _has_nocase(_pl(), "upnp:rootdevice"),
         rate="threshold", count=5, seconds=30, technique="T1133", classtype="policy-violation"),
    Rule(2000015, "UPnP port-mapping request", "tcp", "E", "H", (5000,), established=True,
         match=lambda: _method("POST") & _has(F.col("http_body"), "AddPortMapping")
         & _has(F.col("http_body"), "WANIPConnection"),
         technique="T1133", classtype="policy-violation"),
    Rule(2000016, "Modbus multiple-register write", "tcp", "E", "H", (502,), established=True,
         match=lambda: _bytes(2, b"\x00\x00\x00\x00") & _bytes(7, b"\x10"),
         technique="T0836", classtype="attempted-admin"),
    Rule(2000017, "Modbus enumeration", "tcp", "E", "H", (502,), established=True,
         match=lambda: _bytes(2, b"\x00\x00\x00\x00"),
         rate="threshold", count=10, seconds=30, technique="T0846", classtype="attempted-recon"),
    Rule(2000018, "BACnet read property", "udp", "E", "H", (47808,),
         match=lambda: _bytes(0, b"\x81") & _bytes(4, b"\x0c"),
         rate="threshold", count=20, seconds=60, technique="T0840", classtype="attempted-recon"),
    Rule(2000019, "SMB transaction exploit", "tcp", "E", "H", (445,), established=True,
         match=lambda: _rx(_pl(), "(?s)^.{4,5}\u00ffSMB\u0000{14}") & _bytes(25, b"\x00\x01"),
         technique="T1190", classtype="attempted-admin"),
    Rule(2000020, "SMB session-setup brute force", "tcp", "E", "H", (445,), established=True,
         match=lambda: _rx(_pl(), "(?s)^.{4,8}\u00ffSMBs"),
         rate="threshold", count=10, seconds=120, technique="T1110.001", classtype="attempted-user"),
    Rule(2000021, "Mass service-port scan", "tcp", "E", "H", _SCAN_PORTS, syn_only=True,
         rate="threshold", count=7, seconds=10, technique="T1046", classtype="attempted-recon"),
    Rule(2000022, "Automated exploitation paths", "tcp", "E", "H", (80,), established=True,
         match=lambda: _method("GET") & _rx(_uri(), r"(?di)(?:/cgi-bin|/admin|/setup\.cgi|/shell|/bin/sh)"),
         rate="threshold", count=5, seconds=30, technique="T1190", classtype="web-application-attack"),
    Rule(2000023, "Outbound web request from a decoy", "tcp", "H", "E", (80,), established=True,
         match=lambda: _method("GET"),
         rate="limit", count=1, seconds=60, technique="T1071.001", classtype="trojan-activity",
         priority=1),
    Rule(2000024, "Internal scan from a decoy", "tcp", "H", "H", None, syn_only=True,
         rate="threshold", count=10, seconds=30, technique="T1046", classtype="attempted-recon",
         priority=2),
    Rule(2000025, "Flooding tool download", "http", "E", "H", (80,), established=True,
         match=lambda: _method("GET") & _followed(_uri(), _FLOOD_TOOLS, r"\.(?:exe|elf|bin)"),
         technique="T1498", classtype="trojan-activity"),
]

# -------------------------------------------------------------------- pack B

PACK_B: list[Rule] = [
    Rule(5000001, "Telnet root with botnet default password", "tcp", "E", "H", (23,), established=True,
         match=lambda: _rx(_pl(), "(?si)^.{0,6}root.{0,44}xc3511"),
         technique="T1078.001", classtype="trojan-activity", rev=2, pack="B"),
    Rule(5000002, "Telnet admin/admin", "tcp", "E", "H", (23,), established=True,
         match=lambda: _rx(_pl(), "(?si)^.{0,5}admin.{0,45}admin"),
         technique="T1078.001", classtype="trojan-activity", pack="B"),
    Rule(5000003, "Rapid Telnet scan", "tcp", "E", "H", (23, 2323), syn_only=True,
         rate="both", count=10, seconds=60, technique="T1595.001", classtype="attempted-recon", pack="B"),
    Rule(5000004, "Outbound botnet command channel", "tcp", "H", "E", None, established=True,
         match=lambda: _rx(_pl(), "(?s)^\u0000\u0000.*Mirai"),
         technique="T1071.001", classtype="trojan-activity", pack="B"),
    Rule(5000005, "Download command to a dotted-quad URL", "tcp", "E", "H", None, established=True,
         match=lambda: _has_nocase(_pl(), "wget http")
         & _rx(_pl(), r"(?di)wget\s+http://[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"),
         technique="T1105", classtype="trojan-activity", pack="B"),
    Rule(5000010, "SSH brute force", "tcp", "E", "H", (22,), established=True,
         rate="detection_filter", count=20, seconds=60, technique="T1110.001",
         classtype="attempted-user", pack="B"),
    Rule(5000011, "SSH login with common device credentials", "tcp", "E", "H", (22,), established=True,
         match=lambda: _has_nocase(_pl(), "root") & _rx(_pl(), "(?di)(admin|password|123456|default|root|xc3511)"),
         technique="T1078.001", classtype="attempted-user", pack="B"),
    Rule(5000020, "Function-definition injection in a CGI request", "tcp", "E", "H", (80,),
         established=True,
         match=lambda: _has(_hdr(), "() {") & _function_definition(_pl()),
         technique="T1190", classtype="web-application-attack", rev=2, pack="B"),
    Rule(5000021, "Directory traversal", "tcp", "E", "H", (80,), established=True,
         match=lambda: _has(_uri(), "../") & _rx(_pl(), r"(?di)\.\.(?:/|%2f)"),
         technique="T1083", classtype="web-application-attack", pack="B"),
    Rule(5000022, "Command injection in a URI", "tcp", "E", "H", (80,), established=True,
         match=lambda: _has(_uri(), ";") & _rx(_pl(), r"(?d)(;|\||`|&|\$\()"),
         technique="T1059.004", classtype="web-application-attack", pack="B"),
    Rule(5000023, "CGI directory scan", "tcp", "E", "H", (80,), established=True,
         match=lambda: _has_nocase(_uri(), "/cgi-bin/"),
         rate="both", count=5, seconds=30, technique="T1595.002",
         classtype="web-application-attack", pack="B"),
    Rule(5000030, "RTSP overflow", "tcp", "E", "H", (554,), established=True,
         match=lambda: _rx(_pl(), "(?s)^.{0,12}DESCRIBE.{1025}"),
         technique="T1190", classtype="attempted-user", pack="B"),
    Rule(5000031, "RTSP authentication brute force", "tcp", "E", "H", (554,), established=True,
         match=lambda: _has(_hdr(), "Authorization:"),
         rate="detection_filter", count=10, seconds=60, technique="T1110.001",
         classtype="attempted-user", pack="B"),
    Rule(5000040, "SSDP amplification", "udp", "E", "H", (1900,),
         match=lambda: _rx(_pl(), "(?s)^.{0,12}M-SEARCH.*ST:"),
         rate="both", count=10, seconds=10, technique="T1498.002", classtype="attempted-dos", pack="B"),
    Rule(5000050, "SMB scan", "tcp", "E", "H", (445,), established=True,
         match=lambda: _rx(_pl(), "(?s)^.{0,1}\u00ffSMB.*\u0000\u0000\u0000\u0000"),
         technique="T1210", classtype="attempted-user", pack="B"),
    Rule(5000060, "Modbus read", "tcp", "E", "H", (502,), established=True,
         match=lambda: _bytes(0, b"\x00\x01"),
         technique="T0868", classtype="attempted-recon", pack="B"),
    Rule(5000061, "Modbus write", "tcp", "E", "H", (502,), established=True,
         match=lambda: _bytes(6, b"\x00\x05"),
         technique="T0836", classtype="attempted-admin", pack="B"),
    Rule(5000100, "Rapid port scan", "tcp", "E", "H", None, syn_only=True,
         rate="both", count=20, seconds=10, technique="T1046", classtype="attempted-recon", pack="B"),
    Rule(5000101, "Bot user agent", "tcp", "E", "H", (80,), established=True,
         match=lambda: _has(_hdr(), "User-Agent:")
         & _rx(_pl(), r"(?di)User-Agent:\s*(?:Hello, World|Mozila|\(\) \{ :;|python-requests)"),
         technique="T1071.001", classtype="trojan-activity", pack="B"),
]

ALL_RULES = {r.sid: r for r in PACK_A + PACK_B}


def header_test(rule: Rule) -> Column:
    """Protocol, direction, destination port, flow state and flags of a rule."""
    side = {"E": lambda c: ~F.col(c), "H": lambda c: F.col(c)}
    return scan_test(rule) & side[rule.src]("_src_home") & side[rule.dst]("_dst_home")


def scan_test(rule: Rule) -> Column:
    """The part of ``header_test`` on stored columns, for the Parquet reader to skip other traffic."""
    cond = F.col("proto") == ("udp" if rule.proto == "udp" else "tcp")
    if rule.proto in ("http", "ssh"):
        cond = cond & (F.col("app_proto") == rule.proto)
    if rule.ports is not None:
        cond = cond & F.col("dest_port").isin(list(rule.ports))
    if rule.established:
        cond = cond & F.col("to_server") & F.col("established")
    if rule.syn_only:
        cond = cond & (F.col("tcp_flags") == "S")
    return cond


def rule_test(rule: Rule) -> Column:
    """Full match test of a rule; nulls never match."""
    cond = header_test(rule)
    if rule.match is not None:
        cond = cond & rule.match()
    return F.coalesce(cond, F.lit(False))


def rule_table(spark, rules: list[Rule]) -> DataFrame:
    """The rules' labels and rate clauses as a small DataFrame (one row per rule)."""
    rows = [(r.sid, r.rev, r.name, r.technique, r.classtype, r.effective_priority, r.is_exploit,
             r.rate, r.count, r.seconds) for r in rules]
    schema = ("signature_id long, revision int, signature string, technique string, category string, "
              "priority int, exploit boolean, rate string, rate_count int, rate_seconds int")
    return spark.createDataFrame(rows, schema)


def decoded(traffic: DataFrame) -> DataFrame:
    """Per-record inputs shared by all rules, computed once: address sides and payload text."""
    return traffic.withColumns({
        "_src_home": is_home(F.col("src_ip")),
        "_dst_home": is_home(F.col("dest_ip")),
        "_pl": F.decode(F.col("payload"), "ISO-8859-1"),
    })


def match_rules(traffic: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per (record, matching rule), from a single projection over ``traffic``."""
    matched = F.array_compact(F.array(*[
        F.when(rule_test(r), F.lit(r.sid).cast("long")) for r in rules
    ]))
    return decoded(traffic.where(reduce(or_, map(scan_test, rules)))).select(
        "record_id", "timestamp", "src_ip", "dest_ip", "dest_port", "proto",
        F.explode(matched).alias("signature_id"),
    )


def suppress(alerts: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Drop alerts of a suppressed signature, for every source (null address) or one source."""
    supp = bounded_broadcast(suppressions.select(
        F.col("signature_id").alias("_s_sid"), F.col("src_ip").alias("_s_src")
    ))
    cond = (alerts["signature_id"] == supp["_s_sid"]) & (
        supp["_s_src"].isNull() | (supp["_s_src"] == alerts["src_ip"])
    )
    return alerts.join(supp, cond, "left_anti")


def rule_hits(traffic: DataFrame, rules: list[Rule]) -> DataFrame:
    """Matches of the enabled ``rules`` with each rule's labels and rate clause."""
    enabled = [r for r in rules if r.enabled]
    meta = F.broadcast(rule_table(traffic.sparkSession, enabled))  # one row per rule: fixed and small
    return match_rules(traffic, enabled).join(meta, "signature_id")


def count_hits(hits: DataFrame, hits_are_stored: bool = False) -> DataFrame:
    """Rule matches with the anchored window and position of those of rules with a rate clause."""
    limited = hits.where(F.col("rate").isNotNull())
    counted = anchored_windows(limited, ["signature_id", "src_ip"], "timestamp", ["record_id"],
                               F.col("rate_seconds"), input_is_stored=hits_are_stored)
    return without_counts(hits.where(F.col("rate").isNull())).unionByName(counted)


def without_counts(hits: DataFrame) -> DataFrame:
    return hits.withColumns({
        "window_start": F.lit(None).cast("timestamp"), "position": F.lit(None).cast("int"),
    })


def alerts_from_counted(counted: DataFrame, suppressions: DataFrame | None, key: str) -> DataFrame:
    """Rate clauses, suppression and pseudonyms applied to counted rule matches."""
    due = rate_filter(F.col("rate"), F.col("rate_count"), F.col("position"))
    alerts = counted.where(F.col("rate").isNull() | due)
    if suppressions is not None:
        alerts = suppress(alerts, suppressions)
    return alerts.select(
        "record_id", "timestamp",
        pseudonym(F.col("src_ip"), key).alias("source_ip_anon"),
        "dest_ip", "dest_port", F.col("proto").alias("protocol"),
        "signature_id", "revision", "signature", "category", "technique", "priority", "exploit",
        "window_start", "position",
    )


def detect(traffic: DataFrame, rules: list[Rule], suppressions: DataFrame | None, key: str) -> DataFrame:
    """Alerts of the enabled ``rules`` over ``traffic``.

    One row per alert: record_id, timestamp, source_ip_anon, dest_ip,
    dest_port, protocol, signature_id, revision, signature, category,
    technique, priority, exploit, window_start and position (null for rules
    without a rate clause). Rate-limited rules count matches per source in
    anchored windows; suppression applies after counting.
    """
    if not any(r.rate for r in rules if r.enabled):
        return alerts_from_counted(without_counts(rule_hits(traffic, rules)), suppressions, key)
    # Matches are few next to traffic; store them once so the rule scan runs once.
    hits = materialize(rule_hits(traffic, rules))
    return alerts_from_counted(count_hits(hits, hits_are_stored=True), suppressions, key)
