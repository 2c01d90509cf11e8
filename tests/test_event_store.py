"""The event store holds what the single jobs return, rejects numbers out of range, and may be loaded again."""

import os
from lurelake.plans import privacy
from lurelake.session import shared_dir
from lurelake.sources import logs
from lurelake.sources.tables import read_table


def written(spark, job, data_dir, purpose):
    """The folder that ``job`` writes for ``purpose``, and the rows it returns."""
    before = set(os.listdir(shared_dir(spark)))
    rows = job(spark, data_dir).collect()
    (new,) = [f for f in os.listdir(shared_dir(spark)) if f not in before and f.startswith(purpose)]
    return f"{shared_dir(spark)}/{new}", rows


def test_export_is_written_under_its_dates_in_time_order(spark, sf001):
    root, rows = written(spark, privacy.export_date_range, sf001, "datasets-")
    stored = spark.read.parquet(f"{root}/attack_events_2026-04-01_to_2026-04-07.parquet")
    assert stored.count() == len(rows) > 0
    times = [r.timestamp for r in rows]
    assert times == sorted(times)


def plan(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_reading_a_log_once_gives_its_rows_and_its_unreadable_lines(spark, sf001):
    both = {
        "session_log": (logs.read_session_log, logs.parse_session_log, logs.session_log_quarantine),
        "alert_log": (logs.read_alert_log, logs.parse_alert_log, logs.alert_log_quarantine),
        "conn_log": (logs.read_conn_log, logs.parse_conn_log, logs.conn_log_quarantine),
    }
    # Broken lines made up for the test; the last has a time beyond what a timestamp holds.
    broken = spark.createDataFrame([("f", i, line) for i, line in enumerate(
        ["", "  ", "{", '{"eventid": "x"}', '{"timestamp": "2026-03-02T00:00:00Z"}', "a\tb", "99999999999999999\tb"]
    )], "log_file string, line_no long, line string")
    for name, (read, parse, quarantine) in both.items():
        lines = read_table(spark, sf001, name).select(*broken.columns).unionByName(broken)
        rows = read(lines)
        for got, want in (
            (rows.where("reason is null").drop("reason"), parse(lines)),
            (rows.where("reason is not null").select("log_file", "line_no", "reason"), quarantine(lines).drop("line")),
        ):
            assert got.columns == want.columns
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
