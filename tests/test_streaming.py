"""Streams equal their batch jobs across several micro-batches and a restart."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from lurelake.streaming import detectors
from lurelake.streaming import ingest as stream_ingest
from lurelake.streaming.common import stream_parquet


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files in ``folder``, one per bucket of rows."""
    bucketed = df.withColumn("_p", F.abs(F.hash("log_file", "line_no")) % parts)
    for i in range(parts):
        bucketed.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/part-{i}")
    return [f"{folder}/part-{i}" for i in range(parts)]


def rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_resuming_a_finished_stream_writes_no_result_twice(spark):
    work = tempfile.mkdtemp(prefix="finish-test-")
    source = f"{work}/source"
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def arrive(name, *minutes):
        made = spark.createDataFrame([("k", start + dt.timedelta(minutes=m), m) for m in minutes],
                                     "k string, timestamp timestamp, minute int")
        made.coalesce(1).write.parquet(f"{work}/{name}")
        os.makedirs(source, exist_ok=True)
        for f in os.listdir(f"{work}/{name}"):
            if f.endswith(".parquet"):
                shutil.copyfile(f"{work}/{name}/{f}", f"{source}/{name}.parquet")

    def run():
        def same(df):
            return df

        detector = detectors.Detector(same, same, lambda df: df.withColumn("expires", F.lit(None).cast("timestamp")),
                                      lambda df: df.drop("expires"))
        stream = stream_parquet(spark, source, "k string, timestamp timestamp, minute int")
        detectors.run_finalizing(spark, stream, detector, f"{work}/state", f"{work}/ckpt", dt.timedelta(minutes=10))
        detectors.finish(spark, f"{work}/state", detector)
        return sorted(r.minute for r in detectors.results(spark, f"{work}/state").collect())

    arrive("first", 0, 5, 20)
    assert run() == [0, 5, 20]
    assert run() == [0, 5, 20]
    arrive("second", 15, 21, 40)  # minute 15 comes after its results were closed
    assert run() == [0, 5, 20, 21, 40]
