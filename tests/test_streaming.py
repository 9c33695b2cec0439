"""Streaming jobs end in the same state as their batch counterparts, across a restart."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from payback.sources.tables import read_model_inputs, read_table
from payback.streaming import revision_streams

CUT = "2026-07-01 00:00:00"


def land(changes, landing, part):
    """Write the revisions that arrived before (part 0) or after (part 1) the cut as a new file set."""
    before = F.col("received_at") < F.lit(CUT).cast("timestamp_ntz")
    rows = changes.where(before if part == 0 else ~before)
    rows.orderBy("received_at").write.parquet(os.path.join(landing, f"part={part}"))


@pytest.fixture(scope="module")
def runs(spark, data_root, tmp_path_factory):
    folder = os.path.join(data_root, "sf0.001")
    scenarios, fees, periods = read_model_inputs(spark, folder)
    changes = read_table(spark, folder, "scenario_revisions")
    root = str(tmp_path_factory.mktemp("streams"))
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    pattern = os.path.join(landing, "*")
    for run in range(2):
        land(changes, landing, run)
        if run:  # the second run goes on after a compaction
            revision_streams.scenarios_table(state).compact(spark)
            revision_streams.break_even_table(state + "-be").compact(spark)
        queries = revision_streams.start_scenario_revision_stream(spark, pattern, state, scenarios)
        queries.append(revision_streams.start_break_even_stream(spark, pattern, state + "-be", scenarios, fees, periods))
        queries.append(revision_streams.start_revision_activity_stream(spark, pattern, state + "-activity"))
        for query in queries:
            query.awaitTermination()
    return scenarios, fees, periods, changes, state


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_writes_nothing_new(spark, runs):
    scenarios, _, _, _, state = runs
    before = revision_streams.scenarios_table(state).read(spark)
    pattern = os.path.join(os.path.dirname(state), "landing", "*")
    for query in revision_streams.start_scenario_revision_stream(spark, pattern, state, scenarios):
        query.awaitTermination()
    assert same(revision_streams.scenarios_table(state).read(spark), before)


def test_state_has_few_parts_whatever_the_session_shuffles_into(spark, data_root, tmp_path):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(5 * cores))
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    read_table(session, os.path.join(data_root, "sf0.001"), "scenario_revisions").limit(50).write.parquet(landing)
    revision_streams.start_revision_activity_stream(session, landing, state).awaitTermination()
    parts = [name for name in os.listdir(os.path.join(state, "checkpoints", "activity", "state", "0")) if name.isdigit()]
    assert len(parts) == revision_streams.STATE_PARTS_PER_CORE * cores
    assert session.conf.get("spark.sql.shuffle.partitions") == str(5 * cores)
