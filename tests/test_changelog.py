"""The streams' change log: equal to a plain dictionary through compactions, replays and stops."""

import random
import tempfile

import pytest
from pyspark.sql import types as T

from shelfmetrics.sources import fs
from shelfmetrics.streaming import changelog

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def rows_of(spark, path):
    return sorted(tuple(r) for r in changelog.latest(spark, path, SCHEMA, ["k"]).collect())


def test_log_stays_exact_and_short(spark, monkeypatch):
    rng = random.Random(1)
    path, current = tempfile.mkdtemp(prefix="shelfmetrics-log-"), {}
    assert rows_of(spark, path) == []

    def write(batch, rows):
        df = spark.createDataFrame([(k, v) for k, vs in rows.items() for v in vs], SCHEMA).coalesce(1)
        changelog.write_batch(df, batch, path, ["k"], compact_after=3)

    for batch in range(9):
        # Some keys have two rows in a batch; a newer batch replaces both.
        rows = {k: [f"{batch}-{j}" for j in range(rng.choice([1, 1, 2]))] for k in rng.sample(range(6), 3)}
        if batch == 6:  # stopped after the base was written, before readers were told
            def stop(*args):
                raise OSError("stopped here")

            with monkeypatch.context() as patch, pytest.raises(OSError):
                patch.setattr(fs, "write_new", stop)
                write(batch, rows)
            assert rows_of(spark, path) == sorted((k, v) for k, vs in current.items() for v in vs)
        write(batch, rows)
        if batch in (3, 6, 8):  # the stream runs the batch again, as it does after a stop
            write(batch, rows)
        current |= rows
        assert rows_of(spark, path) == sorted((k, v) for k, vs in current.items() for v in vs)
        folders = {f.rsplit("/", 1)[0] for f in changelog.latest(spark, path, SCHEMA, ["k"]).inputFiles()}
        assert len(folders) <= 4  # a base and three batches


def test_a_batch_without_rows_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="shelfmetrics-log-")
    for batch, rows in enumerate([[], [(1, "a")], [], []]):
        changelog.write_batch(spark.createDataFrame(rows, SCHEMA), batch, path, ["k"], compact_after=1)
    assert rows_of(spark, path) == [(1, "a")]
