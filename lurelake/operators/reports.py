"""Dashboard tiles, statistics, top lists and the daily text report.

All reports are single aggregations over the events table: a partial
aggregate in each scan task, one shuffle of the (small) partial results, and a
final aggregate. Time filters are ``timestamp >= as_of - lookback`` with no
upper bound, plus the matching ``event_date`` bound so a date-partitioned
table is pruned before it is read. Top lists use ``orderBy().limit()``, which
Spark runs as a per-task top-k followed by a merge of k rows per task. Shares
divide by a scalar subquery, never by a value collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelake.functions.timefmt import as_of_literal, readable_quantity
from lurelake.session import store

LOGIN_EVENTS = ["cowrie.login.success", "cowrie.login.failed"]


def filter_since(ev: DataFrame, as_of: dt.datetime, days: int = 0, hours: int = 0) -> DataFrame:
    """Rows of the last ``days``/``hours`` before ``as_of`` (no upper bound)."""
    start = as_of - dt.timedelta(days=days, hours=hours)
    out = ev.where(F.col("timestamp") >= as_of_literal(start))
    if "event_date" in ev.columns:
        # Catalyst does not derive a date bound from a timestamp bound; add it for pruning.
        out = out.where(F.col("event_date") >= F.lit(start.date()))
    return out


def _ranked(grouped: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """Top ``k`` rows by ``order`` with a gapless rank 1..k."""
    top = grouped.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *columns).orderBy("rank")


def top_counts(df: DataFrame, by: list[str], k: int, count_name: str = "event_count") -> DataFrame:
    """The ``k`` most frequent value combinations of ``by``; ties by the values ascending."""
    grouped = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc()] + [F.col(c).asc() for c in by]
    return _ranked(grouped, k, order, by + [count_name])


def _windowed_counts(ev: DataFrame, as_of: dt.datetime, recent_name: str, days: int,
                     by: list[str], count_name: str = "event_count") -> DataFrame:
    """Counts per ``by`` for a recent window and for all time, from one aggregation."""
    start = as_of_literal(as_of - dt.timedelta(days=days))
    grouped = ev.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.col("timestamp") >= start).alias("_recent"),
    )
    rows = F.inline(F.array(
        F.struct(F.lit("all_time").alias("window"), F.col("_all").alias(count_name), F.lit(0).alias("_o")),
        F.struct(F.lit(recent_name).alias("window"), F.col("_recent").alias(count_name), F.lit(1).alias("_o")),
    ))
    out = grouped.select(*by, rows).where(F.col(count_name) > 0)
    return out.orderBy("_o", F.col(count_name).desc(), *by).select("window", *by, count_name)


def total_events(ev: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Event count for the last day and for all time (both rows always present)."""
    start = as_of_literal(as_of - dt.timedelta(days=1))
    agg = ev.agg(
        F.count(F.lit(1)).alias("all_time"),
        F.count_if(F.col("timestamp") >= start).alias("last_day"),
    )
    return agg.select(F.stack(F.lit(2), F.lit("last_day"), "last_day", F.lit("all_time"), "all_time")
                      .alias("window", "event_count"))


def unique_sources(ev: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct source pseudonyms for the last day and for all time."""
    start = as_of_literal(as_of - dt.timedelta(days=1))
    agg = ev.agg(
        F.count_distinct("source_ip_anon").alias("all_time"),
        F.count_distinct(F.when(F.col("timestamp") >= start, F.col("source_ip_anon"))).alias("last_day"),
    )
    return agg.select(F.stack(F.lit(2), F.lit("last_day"), "last_day", F.lit("all_time"), "all_time")
                      .alias("window", "unique_sources"))


def events_per_hour(ev: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Hourly counts for the last ``days`` days in time order; empty hours absent."""
    recent = filter_since(ev, as_of, days=days)
    return (
        recent.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy("hour")
    )


def protocol_distribution(ev: DataFrame, as_of: dt.datetime) -> DataFrame:
    return _windowed_counts(ev, as_of, "last_day", 1, ["protocol"])


def technique_heatmap(ev: DataFrame, as_of: dt.datetime) -> DataFrame:
    classified = ev.where(F.col("attack_technique") != "")
    return _windowed_counts(classified, as_of, "last_7_days", 7, ["attack_tactic", "attack_technique"])


def technique_heatmap_since(ev: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Count per (tactic, technique) of classified rows of the last ``days`` days."""
    recent = ev.where((F.col("timestamp") >= as_of_literal(as_of - dt.timedelta(days=days)))
                      & (F.col("attack_technique") != ""))
    return recent.groupBy("attack_tactic", "attack_technique").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def technique_totals(ev: DataFrame) -> DataFrame:
    classified = ev.where(F.col("attack_technique") != "")
    return classified.agg(
        F.count_distinct("attack_technique").alias("techniques"),
        F.count_distinct(F.when(F.col("attack_tactic") != "", F.col("attack_tactic"))).alias("tactics"),
    )


def counts_by(ev: DataFrame, column: str, count_name: str = "event_count") -> DataFrame:
    """Count per non-empty value of ``column``, most frequent first, ties by value."""
    return (
        ev.where(F.col(column) != "")
        .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column))
    )


def dataset_overview(ev: DataFrame) -> DataFrame:
    agg = ev.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("source_ip_anon").alias("unique_sources"),
        F.count_distinct(F.when(F.col("country_code") != "", F.col("country_code"))).alias("countries"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    first_date, last_date = F.to_date("_first"), F.to_date("_last")
    days = F.datediff(last_date, first_date) + 1
    return agg.select(
        "total_events", "unique_sources", "countries",
        first_date.alias("first_date"), last_date.alias("last_date"),
        F.timestamp_diff("DAY", "_first", "_last").cast("long").alias("span_days"),
        (F.col("total_events") / days).cast("double").alias("events_per_day"),
    )


def daily_volume(ev: DataFrame) -> DataFrame:
    return ev.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("event_count")
    ).orderBy("date")


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half up to two decimals; null when ``whole`` is 0."""
    ratio = F.try_divide(part.cast("decimal(38,0)") * 100, whole.cast("decimal(38,0)"))
    return F.round(ratio.cast("decimal(38,10)"), 2).cast("double")


def bruteforce_share(ev: DataFrame) -> DataFrame:
    agg = ev.agg(
        F.count_if(F.col("is_bruteforce") == 1).alias("bruteforce_events"),
        F.count(F.lit(1)).alias("total_events"),
    )
    return agg.withColumn("bruteforce_pct", percent(F.col("bruteforce_events"), F.col("total_events")))


SERVICE_PORTS = [("SSH", [22]), ("Telnet", [23, 2323]), ("HTTP", [80, 443])]


def service_family(port: Column) -> Column:
    expr = None
    for name, ports in SERVICE_PORTS:
        expr = F.when(port.isin(ports), F.lit(name)) if expr is None else expr.when(port.isin(ports), F.lit(name))
    return expr.otherwise(F.lit("Other"))


def service_share(ev: DataFrame) -> DataFrame:
    total = ev.select(F.count(F.lit(1))).scalar()
    grouped = ev.groupBy(service_family(F.col("dest_port")).alias("service")).agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return grouped.withColumn("pct", percent(F.col("event_count"), total)).orderBy(
        F.col("event_count").desc(), "service"
    )


NUMERIC_TYPES = {"int", "bigint", "smallint", "tinyint"}


def count_up_to(df: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct values of each column in order: column_name, value, ``repeats`` and ``upto``, the rows up to that value.

    Values are counted, then range-partitioned. Each part adds up its own counts,
    and only the totals of the parts are added up in one place, so neither a
    column nor a value has to fit in a task. Nulls are left out.
    """
    counts = df.unpivot([], columns, "column_name", "value").where("value is not null").groupBy(
        "column_name", "value"
    ).agg(F.count(F.lit(1)).alias("repeats"))
    parts = store(
        counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()), "value-counts"
    )
    totals = parts.groupBy("column_name", "part").agg(F.sum("repeats").alias("total"))
    earlier = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("column_name", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return parts.join(F.broadcast(before), ["column_name", "part"]).select(  # at most a row per column and part
        "column_name", "value", "repeats", (F.col("before") + F.sum("repeats").over(within)).alias("upto")
    )


def quantiles(df: DataFrame, columns: list[str], shares: dict[str, float]) -> DataFrame:
    """Exact quantiles of integer columns, interpolated linearly: column_name and a column for each of ``shares``.

    Columns without a value have no row.
    """
    ranked = count_up_to(df, columns)
    sizes = F.broadcast(ranked.groupBy("column_name").agg(F.max("upto").alias("n")))  # a row per column
    found = []
    for name, share in shares.items():
        place = (F.col("n") - 1) * F.lit(share)  # counted from 0
        value = F.col("value").cast("double")

        def at(rank: Column) -> Column:
            return F.max(F.when((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("repeats")), value))

        found += [at(F.floor(place)).alias(f"low_{name}"), at(F.ceil(place)).alias(f"high_{name}"),
                  F.max(place - F.floor(place)).alias(f"rest_{name}")]
    return ranked.join(sizes, "column_name").groupBy("column_name").agg(*found).select("column_name", *(
        (F.col(f"low_{q}") * (1 - F.col(f"rest_{q}")) + F.col(f"high_{q}") * F.col(f"rest_{q}")).alias(q) for q in shares
    ))


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, non-null count, and for integer columns mean, sample deviation and exact quartiles.

    One aggregation computes every statistic but the quartiles of all columns; its
    single row is then turned into one row per column.
    """
    aggs, rows = [], []
    for i, (name, dtype) in enumerate(df.dtypes):
        col = F.col(f"`{name}`")
        aggs.append(F.count(col).alias(f"n{i}"))
        numeric = dtype in NUMERIC_TYPES
        if numeric:
            value = col.cast("double")
            aggs += [
                F.avg(value).alias(f"mean{i}"),
                F.stddev_samp(value).alias(f"sd{i}"),
                F.min(value).alias(f"min{i}"),
                F.max(value).alias(f"max{i}"),
            ]
        null = F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.col(f"n{i}").alias("non_null"),
            (F.col(f"mean{i}") if numeric else null).alias("mean"),
            (F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")) if numeric else null).alias("stddev"),
            (F.col(f"min{i}") if numeric else null).alias("min"),
            (F.col(f"max{i}") if numeric else null).alias("max"),
        ))
    profile = df.agg(*aggs).select(F.inline(F.array(*rows)))
    shares = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    numbers = [name for name, dtype in df.dtypes if dtype in NUMERIC_TYPES]
    if numbers:
        profile = profile.join(F.broadcast(quantiles(df, numbers, shares)), "column_name", "left")  # a row per column
    else:
        profile = profile.withColumns({q: F.lit(None).cast("double") for q in shares})
    return profile.select("column_name", "data_type", "non_null", "mean", "stddev", "min", *shares, "max")


def top_countries(
    ev: DataFrame, as_of: dt.datetime, k: int = 10, days: int | None = 7, keep_unknown: bool = False
) -> DataFrame:
    """Countries with most events in the last ``days`` days, or of all time if that is None.

    ``keep_unknown`` also ranks the events without a country, under ''.
    """
    rows = ev if days is None else filter_since(ev, as_of, days=days)
    return top_counts(rows if keep_unknown else rows.where(F.col("country_code") != ""), ["country_code"], k)


def logins(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("event_type").isin(LOGIN_EVENTS))


def top_login_usernames(ev: DataFrame, as_of: dt.datetime, k: int = 20, days: int = 7) -> DataFrame:
    return top_counts(logins(filter_since(ev, as_of, days=days)), ["username"], k, "attempts")


def top_bruteforce_usernames(ev: DataFrame, k: int = 20) -> DataFrame:
    rows = ev.where((F.col("is_bruteforce") == 1) & (F.col("username") != ""))
    return top_counts(rows, ["username"], k)


def top_exploit_techniques(ev: DataFrame, as_of: dt.datetime, k: int = 10, days: int = 7) -> DataFrame:
    rows = filter_since(ev, as_of, days=days).where(F.col("is_exploit") == 1)
    return top_counts(rows, ["attack_technique"], k)


def latest_downloads(ev: DataFrame, as_of: dt.datetime, k: int = 50, days: int = 7) -> DataFrame:
    rows = filter_since(ev, as_of, days=days).where(F.col("event_type") == "cowrie.session.file_download")
    cols = ["timestamp", "file_hash", "url", "country_code", "file_size"]
    return rows.select(*cols).orderBy(
        F.col("timestamp").desc(), "file_hash", "url", "country_code", "file_size"
    ).limit(k)


def top_ports(ev: DataFrame, k: int = 10, by_protocol: bool = False) -> DataFrame:
    """The ports, or pairs of port and protocol, with most events."""
    return top_counts(ev, ["dest_port", "protocol"] if by_protocol else ["dest_port"], k)


def top_techniques(ev: DataFrame, k: int = 15) -> DataFrame:
    return top_counts(ev.where(F.col("attack_technique") != ""), ["attack_tactic", "attack_technique"], k)


def top_credentials(ev: DataFrame, known: DataFrame, k: int = 10) -> DataFrame:
    """Most tried (username, password hash) pairs, their share, and known factory defaults."""
    attempts = logins(ev).where(F.col("password_hash") != "")
    total = attempts.select(F.count(F.lit(1))).scalar()
    grouped = attempts.groupBy("username", "password_hash").agg(F.count(F.lit(1)).alias("attempts"))
    order = [F.col("attempts").desc(), F.col("username"), F.col("password_hash")]
    top = grouped.orderBy(*order).limit(k)
    defaults = known.groupBy("username", "password_hash").agg(F.min("password").alias("password"))
    ranked = top.join(defaults, ["username", "password_hash"], "left")
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return ranked.select(
        rank.alias("rank"), "username", "password_hash", "attempts",
        percent(F.col("attempts"), total).alias("share_pct"),
        F.col("password").isNotNull().alias("known_default"),
        "password",
    ).orderBy("rank")


def technique_coverage(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogued and observed techniques with their exact-match event counts."""
    counts = ev.where(F.col("attack_technique") != "").groupBy(
        F.col("attack_technique").alias("technique")
    ).agg(F.count(F.lit(1)).alias("_n"))
    joined = catalog.select("technique", "matrix").join(counts, "technique", "full_outer")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select("technique", "matrix", (n > 0).alias("observed"), n.alias("event_count"))


def daily_report(ev: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(metric, value) text rows for the last day: totals, sources, top country."""
    recent = filter_since(ev, as_of, days=1)
    totals = recent.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_distinct("source_ip_anon").alias("_sources"),
    ).select(F.stack(
        F.lit(2),
        F.lit("Total Events"), readable_quantity(F.col("_total")),
        F.lit("Unique Source IPs"), readable_quantity(F.col("_sources")),
    ).alias("metric", "value"))
    top = (
        recent.where(F.col("country_code") != "")
        .groupBy("country_code").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), "country_code").limit(1)
        .select(F.lit("Top Country").alias("metric"),
                F.format_string("%s (%d attacks)", "country_code", "_n").alias("value"))
    )
    return totals.unionByName(top)
