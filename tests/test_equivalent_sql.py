"""Every job with an equivalent SQL statement returns the same rows as that SQL on DuckDB."""

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest

from lurelake.plans import dashboards, rollups

TABLES = ["attack_events", "known_credentials", "technique_catalog"]

CASES = {
    name: (getattr(module, name), getattr(module, name.upper() + "_SQL"))
    for module in (dashboards, rollups)
    for name in dir(module)
    if name.endswith("_SQL") is False and hasattr(module, name.upper() + "_SQL")
}


def normalise(df):
    rows = []
    for rec in df.itertuples(index=False):
        out = []
        for v in rec:
            if v is None or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, float):
                out.append(round(v, 6))
            elif isinstance(v, pd.Timestamp):
                out.append(v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime())
            elif isinstance(v, dt.datetime):
                out.append(v.replace(tzinfo=None))
            elif isinstance(v, dt.date):
                out.append(dt.datetime(v.year, v.month, v.day))
            elif hasattr(v, "item"):
                out.append(v.item())
            else:
                out.append(v)
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_equivalent_sql(spark, duck, data_root, folder, name):
    root = f"{data_root}/{folder}"
    for t in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    job, sql = CASES[name]
    got = job(spark, root).toPandas()
    want = duck.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert normalise(got) == normalise(want)
