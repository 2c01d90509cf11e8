"""Privacy jobs: rotating pseudonyms, audits, redaction, subject requests and releases.

Subject requests are few next to events: each request is hashed on the driver
side of the plan into its candidate pseudonyms (full and 32-character), and
the candidates are joined to the events on ``source_ip_anon`` with a
size-checked broadcast, so the events are scanned once and never shuffled.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.functions.crypto import hmac_sha256_hex
from lurelake.functions.text import (
    EMAIL_PATTERN,
    PHONE_PATTERN,
    redact_emails,
    redact_pii_text,
    strip_query,
)
from lurelake.operators.enrich import bounded_broadcast
from lurelake.schemas import EVENT_COLUMN_NAMES, EXPORT_COLUMNS
from lurelake.session import store

RETENTION_DAYS = 90


def iso_week(ts: Column) -> Column:
    """ISO 8601 week of a timestamp's UTC date as 'YYYY-Www' (week-year of its Thursday)."""
    day = F.to_date(ts)
    weekday = (F.dayofweek(day) + 5) % 7 + 1            # Monday 1 .. Sunday 7
    thursday = F.date_add(day, (F.lit(4) - weekday).cast("int"))
    return F.concat(F.year(thursday).cast("string"), F.lit("-W"), F.lpad(F.weekofyear(day).cast("string"), 2, "0"))


def weekly_pseudonym(address: Column, week: Column, secret: str, length: int = 32) -> Column:
    return F.substring(hmac_sha256_hex(address, F.concat(week, F.lit("-" + secret))), 1, length)


def pseudonymize_weekly(parsed: DataFrame, secret: str, length: int = 32, carry: list[str] | None = None) -> DataFrame:
    """Pseudonyms keyed by 'YYYY-Www-secret': stable within an ISO week, new each week."""
    rows = parsed.where(F.col("src_ip").isNotNull()).withColumn("week", iso_week(F.col("timestamp")))
    anon = weekly_pseudonym(F.col("src_ip"), F.col("week"), secret, length)
    return rows.select("log_file", "line_no", "week", anon.alias("source_ip_anon"), *(carry or []))


def audit_collisions(parsed: DataFrame, key: str, lengths: tuple[int, ...] = (64, 32)) -> DataFrame:
    """Distinct addresses, distinct pseudonyms and colliding pseudonyms per pseudonym length."""
    addresses = parsed.where(F.col("src_ip").isNotNull()).select("src_ip").distinct()
    full = addresses.select(hmac_sha256_hex(F.col("src_ip"), key).alias("p"))
    per_length = full.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("pseudonym_length"), F.substring("p", 1, n).alias("p")) for n in lengths
    ])).alias("x")).select("x.*")
    counted = per_length.groupBy("pseudonym_length", "p").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("pseudonym_length").agg(
        F.sum("n").cast("long").alias("distinct_addresses"),
        F.count(F.lit(1)).alias("distinct_pseudonyms"),
        F.count_if(F.col("n") > 1).alias("colliding_pseudonyms"),
    )


def redact_events(ev: DataFrame) -> DataFrame:
    """Changed rows after redacting payload and user agent, once per event id."""
    emails = F.regexp_count(F.col("payload"), F.lit(EMAIL_PATTERN)) + F.regexp_count(
        F.col("user_agent"), F.lit(EMAIL_PATTERN))
    phones = F.regexp_count(redact_emails(F.col("payload")), F.lit(PHONE_PATTERN)) + F.regexp_count(
        redact_emails(F.col("user_agent")), F.lit(PHONE_PATTERN))
    out = ev.select(
        "event_id",
        redact_pii_text(F.col("payload")).alias("payload"),
        redact_pii_text(F.col("user_agent")).alias("user_agent"),
        emails.cast("long").alias("emails"),
        phones.cast("long").alias("phones"),
    ).where((F.col("emails") > 0) | (F.col("phones") > 0))
    return out.dropDuplicates(["event_id"])


def publish_dataset(ev: DataFrame) -> DataFrame:
    """Public release: the eighteen export columns with hour-floored times, 32-character
    pseudonyms, redacted payloads and URLs without query strings."""
    replaced = {
        "timestamp": F.date_trunc("hour", "timestamp"),
        "source_ip_anon": F.substring("source_ip_anon", 1, 32),
        "payload": redact_pii_text(F.col("payload")),
        "url": strip_query(F.col("url")),
    }
    return ev.select(*[replaced.get(c, F.col(c)).alias(c) for c in EXPORT_COLUMNS])


def normalise_address(text: Column) -> Column:
    return F.lower(F.trim(text))


def request_pseudonyms(requests: DataFrame, key: str, kind: str) -> DataFrame:
    """Requests of one kind with normalised address, pseudonym, and both match forms."""
    rows = requests.where(F.col("request_type") == kind).withColumn("address", normalise_address(F.col("address")))
    rows = rows.withColumn("pseudonym", hmac_sha256_hex(F.col("address"), key))
    return rows.withColumn(
        "_match", F.explode(F.array_distinct(F.array(F.col("pseudonym"), F.substring("pseudonym", 1, 32))))
    )


def subject_access(requests: DataFrame, ev: DataFrame, key: str, days: int = RETENTION_DAYS) -> DataFrame:
    """Per access request: matching events, first and last time, and the deletion date."""
    candidates = request_pseudonyms(requests, key, "access")
    probe = bounded_broadcast(candidates.select("request_id", "_match"))
    hits = ev.select("source_ip_anon", "timestamp").join(
        probe, ev["source_ip_anon"] == probe["_match"]
    ).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    base = candidates.select("request_id", "address", "pseudonym").distinct()
    out = base.join(hits, "request_id", "left")
    return out.select(
        "request_id", "address", "pseudonym",
        F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
        "first_seen", "last_seen",
        F.date_add(F.to_date("last_seen"), days).alias("deletion_date"),
    )


def subject_erase(requests: DataFrame, ev: DataFrame, key: str) -> DataFrame:
    """The events without any row of an address whose owner asked for erasure."""
    candidates = request_pseudonyms(requests, key, "erase").select(F.col("_match").alias("_erase")).distinct()
    probe = bounded_broadcast(candidates)
    return ev.join(probe, ev["source_ip_anon"] == probe["_erase"], "left_anti").select(*ev.columns)


def erased_dates(requests: DataFrame, ev: DataFrame, key: str) -> DataFrame:
    """Event dates holding at least one row to erase (the partitions to rewrite)."""
    candidates = request_pseudonyms(requests, key, "erase").select(F.col("_match").alias("_erase")).distinct()
    probe = bounded_broadcast(candidates)
    return ev.join(probe, ev["source_ip_anon"] == probe["_erase"], "left_semi").select("event_date").distinct()


def apply_retention(ev: DataFrame, as_of: dt.datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows still inside the retention period: ``timestamp + days > as_of``."""
    cutoff = as_of - dt.timedelta(days=days)
    keep = ev.where(F.col("timestamp") > F.lit(cutoff).cast("timestamp"))
    if "event_date" in ev.columns:
        keep = keep.where(F.col("event_date") >= F.lit(cutoff.date()))
    return keep


def snapshot_recent(ev: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    start = as_of - dt.timedelta(days=days)
    return ev.where(
        (F.col("timestamp") >= F.lit(start).cast("timestamp")) & (F.col("event_date") >= F.lit(start.date()))
    ).select(*EVENT_COLUMN_NAMES)


def export_rows(ev: DataFrame, date_from: dt.date, date_to: dt.date | None = None) -> DataFrame:
    """The eighteen export columns of events whose date lies in [date_from, date_to], in time order."""
    date_to = date_to or dt.datetime.now(dt.timezone.utc).date()
    rows = ev.where(F.col("event_date").between(F.lit(date_from), F.lit(date_to)))
    return rows.select(*EXPORT_COLUMNS).orderBy("timestamp")


def import_dataset(exported: DataFrame) -> DataFrame:
    """An exported dataset as a table: the same rows plus ``event_date``, in time order."""
    return exported.withColumn("event_date", F.to_date("timestamp")).orderBy("timestamp")


def subject_history(requests: DataFrame, parsed: DataFrame, secret: str, days: int = RETENTION_DAYS) -> DataFrame:
    """Per access request and week: what is stored under the pseudonym that its address had in that week.

    Only the weeks that have events are tried, each with its own key. ``parsed`` are
    session lines; they are reduced to weekly pseudonyms with their counts before the
    requests are looked up. A request without a match has one row, with week ''.
    """
    stored = pseudonymize_weekly(parsed, secret, carry=["timestamp"]).groupBy("week", "source_ip_anon").agg(
        F.count(F.lit(1)).alias("event_count"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    stored = store(stored, "weekly-pseudonyms")
    asked = requests.where("request_type = 'access'").select("request_id", normalise_address(F.col("address")).alias("src_ip"))
    weeks = stored.select("week").distinct()
    # A key for each week of the retention period: a few rows beside each request.
    keyed = asked.withColumn("week", F.explode(F.array([F.lit(r.week) for r in weeks.collect()]).cast("array<string>")))
    keyed = keyed.withColumn("source_ip_anon", weekly_pseudonym(F.col("src_ip"), F.col("week"), secret))
    found = stored.join(keyed.drop("src_ip"), ["week", "source_ip_anon"])
    return asked.select("request_id").join(found, "request_id", "left").select(
        "request_id", F.coalesce("week", F.lit("")).alias("week"), "source_ip_anon",
        F.coalesce("event_count", F.lit(0).cast("long")).alias("event_count"), "first_seen", "last_seen",
        F.date_add(F.to_date("last_seen"), days).alias("deletion_date"),
    )


def measure_reidentification(release: DataFrame) -> DataFrame:
    """Per source of a release: in how small a crowd its hours, countries and networks put it.

    A sighting is a source in one hour, country and network; its crowd are all sources
    seen with the same three. Sightings are counted once however often they repeat, so
    a busy source weighs no more than others.
    """
    place = ["timestamp", "country_code", "asn"]
    sightings = release.where("source_ip_anon <> ''").select("source_ip_anon", *place).distinct()
    crowds = sightings.groupBy(*place).agg(F.count(F.lit(1)).alias("crowd"))
    known = reduce(Column.__and__, (F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")) for c in place))
    alone = F.col("crowd") == 1
    return sightings.alias("s").join(crowds.alias("c"), known).groupBy("source_ip_anon").agg(
        F.count(F.lit(1)).alias("sightings"), F.min("crowd").alias("smallest_crowd"),
        F.count_if(alone).alias("singled_out"), F.min(F.when(alone, F.col("s.timestamp"))).alias("first_singled_out"),
    )
