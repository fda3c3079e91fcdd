"""The hub stream equals the batch answer, drops copies across triggers and resumes from its checkpoint."""

import datetime
import os
import tempfile

from pyspark.sql import Row

from oracle import rows_of_spark
from tessera.sources import schemas
from tessera.streaming import flights_stream as FS


def _flight(fid, dest, delay, hour, origin="HUB"):
    values = {f.name: None for f in schemas.FLIGHTS.fields}
    values.update(
        flight_id=fid, origin=origin, dest=dest, arr_delay=delay,
        ingested_at=datetime.datetime(2018, 3, 1, hour, 0, 0),
    )
    return Row(**values)


def _write(spark, rows, folder):
    spark.createDataFrame(rows, schemas.FLIGHTS).coalesce(1).write.mode("append").parquet(folder)


def test_stream_resumes_without_double_counting(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    source, target, ckpt = (os.path.join(base, p) for p in ("in", "out", "ckpt"))
    first = [
        _flight(1, "AAA", 10.0, 1), _flight(2, "AAA", 20.0, 1), _flight(3, "BBB", None, 1),
        _flight(4, "CCC", 5.0, 1, origin="XYZ"), _flight(2, "AAA", 20.0, 1),
    ]
    _write(spark, first, source)
    got = FS.run_hub_dest_delay(spark, source, "HUB", target, ckpt)
    assert rows_of_spark(got) == [("AAA", 15.0, 2)]
    # A late copy of flight 2 in the next file, and new flights.
    second = [_flight(2, "AAA", 20.0, 1), _flight(5, "BBB", 7.0, 2), _flight(6, "AAA", 30.0, 3)]
    _write(spark, second, source)
    got = FS.run_hub_dest_delay(spark, source, "HUB", target, ckpt)
    batch = FS.dest_delay_means(spark.read.parquet(source).dropDuplicates(["flight_id"]), "HUB")
    assert rows_of_spark(got) == rows_of_spark(batch) == [("AAA", 20.0, 3), ("BBB", 7.0, 1)]


def test_most_frequent_origin_counts_copies_once(spark):
    rows = [_flight(1, "A", 1.0, 1, "P"), _flight(1, "A", 1.0, 1, "P"), _flight(2, "A", 1.0, 1, "Q"),
            _flight(3, "A", 1.0, 1, "Q")]
    assert FS.most_frequent_origin(spark.createDataFrame(rows, schemas.FLIGHTS)) == "Q"
