"""Incremental job output is independent of arrival order, batch size, redelivery and failures."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, desc

from flowloom.errors import InputError
from flowloom.plans.apply import FEED_ORDER, apply_state, clean_feed
from flowloom.queries import inputs
from flowloom.queries.definitions import get_job_sql
from flowloom.runtime.staging import local_table
from flowloom.sinks.subnets import SubnetStore
from flowloom.sinks.versions import Versions
from flowloom.streaming.aggregates import NodeFeatures, WindowClassCounts
from flowloom.streaming.capture_ingest import CaptureIngest
from flowloom.streaming.closed_snapshots import ClosedSnapshotPublisher
from flowloom.streaming.features import ScaledFlows
from flowloom.streaming.feed import read_feed
from flowloom.streaming.replay import replay_feed
from flowloom.streaming.snapshot_store import SnapshotStore
from tests.exports import make_flow_lines, write_flow_export
from tests.support import assert_same_table, get_file_mtimes, minute, run_sql


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return inputs.feed(spark, odd_dir)


@pytest.fixture(scope="module")
def state(spark, odd_dir):
    return inputs.fit_and_save_flow_state(spark, odd_dir)


@pytest.fixture(scope="module")
def overlapping(feed):
    """Return two deliveries, split by record ID rather than time, that share a third of the records."""
    return [
        feed.where(col("record_id") % 3 != excluded_remainder)
        for excluded_remainder in (0, 1)
    ]


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max((output_dir / "checkpoint" / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def fail_to_finish(*_):
    raise OSError("the cluster went away")


@pytest.mark.parametrize("name", ["stream_node_features", "stream_scaled_flows"])
def test_redelivery_and_batch_replay_create_no_duplicates(
    spark, odd_dir, overlapping, state, tmp_path, name
):
    landing_dir = str(tmp_path / "landing")
    output_dir = tmp_path / "out"
    job = (
        NodeFeatures(spark, str(output_dir))
        if name == "stream_node_features"
        else ScaledFlows(spark, str(output_dir), state)
    )
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for delivery in overlapping:
        delivery.write.parquet(landing_dir, mode="append")
        job.catch_up(read_feed(spark, landing_dir, delivery.schema), state_partitions=2)
        delete_last_commit(output_dir)
    assert_same_table(job.table(), run_sql(get_job_sql(name), odd_dir))
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_failed_batch_is_reprocessed_on_restart(
    spark, odd_dir, feed, tmp_path, monkeypatch
):
    feed.repartition(2).write.parquet(str(tmp_path / "landing"))
    source = read_feed(spark, str(tmp_path / "landing"), feed.schema, files_per_batch=1)
    job = WindowClassCounts(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Versions, "finish", fail_to_finish)
        job.catch_up(source, state_partitions=2)
    job.catch_up(source)
    assert_same_table(
        job.table(), run_sql(get_job_sql("stream_window_class_counts"), odd_dir)
    )


def test_max_lateness_bounds_state_and_tolerates_future_timestamps(spark, tmp_path):
    schema = "record_id long, exported_at timestamp_ntz, time_text string, src_ip string, dst_ip string, label string"
    on_time_rows = [
        (n, minute(n + 4), str(minute(n)), "a", "b", "Benign") for n in range(100)
    ]
    future_row = (-1, minute(9), "1/1/2999 0:00", "a", "b", "Scan")
    late_row = (-2, minute(70), str(minute(64)), "a", "b", "Scan")
    landing_dir = str(tmp_path / "landing")
    job = WindowClassCounts(
        spark, str(tmp_path / "out"), max_lateness=timedelta(minutes=5)
    )
    for rows in ([*on_time_rows[:50], future_row], [*on_time_rows, late_row]):
        delivery = local_table(spark, rows, schema)
        delivery.write.parquet(landing_dir, mode="append")
        job.catch_up(read_feed(spark, landing_dir, delivery.schema), state_partitions=1)
    assert sorted(job.table().collect()) == [
        (minute(n), "Benign", 1) for n in range(100)
    ]
    assert sorted(row.record_id for row in job.late_flows().collect()) == [-2, -1]
    for operator_id in (0, 1):
        operator_state = (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(f"{job.output}/checkpoint")
        )
        assert operator_state.count() == 11


def test_closed_window_records_are_published_or_marked_late_exactly_once(
    spark, odd_dir, feed, tmp_path
):
    job = ClosedSnapshotPublisher(spark, str(tmp_path))
    assert_same_table(
        replay_feed(feed, job, batches=7),
        run_sql(get_job_sql("stream_closed_snapshots"), odd_dir),
    )
    late_ids = (
        clean_feed(feed)
        .where("exported_at > window_start + INTERVAL 620 SECONDS")
        .select("record_id")
        .distinct()
    )
    assert late_ids.count() > 0
    assert_same_table(job.late_flows().select("record_id"), late_ids)


def test_published_snapshots_are_immutable(spark, feed, overlapping, tmp_path):
    landing_dir = str(tmp_path / "landing")
    job = ClosedSnapshotPublisher(spark, str(tmp_path / "out"))
    last_export = feed.orderBy(desc("exported_at")).limit(1)
    published = []
    for delivery in (overlapping[0].union(last_export), overlapping[1]):
        delivery.write.parquet(landing_dir, mode="append")
        job.catch_up(read_feed(spark, landing_dir, feed.schema))
        delete_last_commit(tmp_path / "out")
        published.append(job.edges().toArrow())
    assert_same_table(*published)
    exported_on_time = job.late_flows().where(
        "exported_at <= window_start + INTERVAL 620 SECONDS"
    )
    assert exported_on_time.where("record_id % 3 = 0").count() > 0


def test_landed_files_are_ingested_exactly_once(spark, tmp_path):
    job = CaptureIngest(spark, str(tmp_path / "out"), str(tmp_path / "landing"))
    for name, n_flows in (("b 10:00.csv", 5), ("a.csv", 7), ("_c.csv", 2)):
        write_flow_export(tmp_path / "landing" / name, make_flow_lines(n_flows))
        write_flow_export(
            tmp_path / "landing" / f"{name}.bak", make_flow_lines(n_flows)
        )
        job.catch_up(job.source())
        delete_last_commit(tmp_path / "out")
    assert dict(job.table().groupBy("file_name").count().collect()) == {
        "a.csv": 7,
        "b 10:00.csv": 5,
        "_c.csv": 2,
    }


def test_incremental_merges_match_full_build(
    spark, feed, overlapping, state, tmp_path, monkeypatch
):
    SnapshotStore(spark, str(tmp_path), state).merge(overlapping[1])
    store = SnapshotStore(spark, str(tmp_path), state)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Versions, "finish", fail_to_finish)
        store.merge(overlapping[0])
    assert store.merge(overlapping[0]) > 0
    mtimes_before = get_file_mtimes(tmp_path)
    assert store.merge(feed) == store.merge(feed.limit(0)) == 0
    assert get_file_mtimes(tmp_path) == mtimes_before

    nodes, edges = apply_state(feed, state)
    assert_same_table(store.nodes(), nodes.select(store.nodes().columns))
    assert_same_table(store.edges(), edges.select(store.edges().columns))


def test_late_flow_rewrites_only_its_own_window(spark, feed, state, tmp_path):
    late_flow = clean_feed(feed).first()
    store = SnapshotStore(spark, str(tmp_path), state)
    store.merge(feed.where(col("record_id") != late_flow.record_id))
    assert store.merge(feed) == 1
    rewritten = spark.read.parquet(str(tmp_path / "v000002" / "nodes"))
    assert {row.window_start for row in rewritten.collect()} == {late_flow.window_start}


def test_apply_state_rejects_flows_missing_a_saved_feature(feed, state):
    with pytest.raises(InputError, match="saved features: rtt_ms"):
        apply_state(feed.drop("rtt_ms"), state)


def test_subnet_store_extend_is_idempotent(spark, feed, state, tmp_path):
    store = SubnetStore(spark, str(tmp_path))
    store.save(state.subnets)
    previous_max_id = store.extend(clean_feed(feed), FEED_ORDER)
    extended = store.load().toArrow()
    assert (
        store.extend(clean_feed(feed), FEED_ORDER)
        == extended.num_rows
        > previous_max_id
    )
    assert_same_table(store.load(), extended)
    assert_same_table(
        store.load().where(col("subnet_id") <= previous_max_id), state.subnets
    )
