"""Row numbering and lookup joins match under both plans, and the large plan spreads hot keys across partitions."""

import itertools
import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_rows, running_sum
from flowloom.runtime.limits import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from flowloom.runtime.session import changed_settings
from flowloom.runtime.staging import (
    local_table,
    materialize,
    materialize_with,
    get_size,
)
from tests.support import LARGE_DATA_CONF, collect_column

N_ROWS = 24_000
MULTI_PARTITION_CONF = LARGE_DATA_CONF | {
    GROUP_ROWS_SETTING: "1000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(N_ROWS).selectExpr(
        "id AS row_id", "IF(id % 2 = 0, 0, id % 500) AS key"
    )


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("by", [(), ("group",)])
def test_rows_are_numbered_without_gaps(spark, either_plan, by):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaab\U0001f6f0"), key)
        for key in rng.sample(range(-(2**62), 2**62, 4), 200)
    ]
    numbered = number_rows(
        local_table(spark, rows, "group string, key long"),
        "n",
        [desc("key")],
        by,
        start=1,
    )
    for group, key, n in numbered.select("group", "key", "n").collect():
        assert n == sum(
            other_key >= key and (not by or other_group == group)
            for other_group, other_key in rows
        )
    assert numbered.count() == len(rows)


def test_sorted_numbering_leaves_partitions_in_order(spark, either_plan):
    df = spark.range(300).selectExpr("id % 3 AS group", "xxhash64(id) AS key")
    rows = (
        number_rows(df, "n", ["key"], ["group"], keep_sorted=True)
        .select("group", "n")
        .collect()
    )
    assert rows == [(group, n) for group in range(3) for n in range(100)]


def test_number_rows_handles_empty_input(spark, either_plan):
    assert number_rows(spark.range(0), "n", ["id"], largest_group=100).count() == 0


def test_number_rows_spreads_hot_key_across_partitions(spark, skewed):
    with changed_settings(
        spark, MULTI_PARTITION_CONF | {BROADCAST_BYTES_SETTING: "1000000"}
    ):
        numbered = materialize(number_rows(skewed, "n", ["row_id"], ["key"]))
        assert get_max_partition_rows(numbered) < N_ROWS / 5
        assert numbered.where("key = 0 AND n != row_id / 2").count() == 0


def test_row_numbers_and_counts_are_exact_after_task_retries(spark, skewed):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    def inject_failures(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    with changed_settings(spark, MULTI_PARTITION_CONF):
        numbered = materialize(
            inject_failures(
                number_rows(
                    inject_failures(skewed), "n", ["row_id"], largest_group=N_ROWS
                )
            )
        )
    assert get_size(numbered).rows == numbered.where("n = row_id").count() == N_ROWS


def test_running_sums(spark, either_plan):
    rows = [(group, 3 * index, index % 5 - 1) for group in "ab" for index in range(40)]
    summed = running_sum(
        local_table(spark, rows, "group string, place long, x long"),
        "sum",
        "x",
        "place",
        ["group"],
    )
    assert collect_column(summed, "sum", by=["group", "place"]) == 2 * list(
        itertools.accumulate(x for _, _, x in rows[:40])
    )


@pytest.mark.parametrize("usage", [None, "count"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, usage):
    lookup_df = (
        skewed.groupBy("key").count().where("key != 1").withColumn("value", -col("key"))
    )
    with changed_settings(spark, MULTI_PARTITION_CONF):
        joined = materialize(
            lookup_join(skewed, lookup_df, ["key"], ["value"], usage=usage)
        )
        assert get_max_partition_rows(joined) < N_ROWS / 3
    assert joined.count() == N_ROWS
    assert joined.where("value IS DISTINCT FROM nullif(-key, -1)").count() == 0


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    lookup_df = materialize(
        spark.range(10).selectExpr("id", "id AS small", "repeat('x', 1000) AS large")
    )
    with changed_settings(spark, LARGE_DATA_CONF | {BROADCAST_BYTES_SETTING: "5000"}):
        assert "Broadcast" in get_executed_plan(
            lookup_join(spark.range(20), lookup_df, ["id"], ["small"])
        )
        assert "Broadcast" not in get_executed_plan(
            lookup_join(spark.range(20), lookup_df, ["id"], ["large"])
        )


def test_materialize_records_size_and_truncates_lineage(spark, tmp_path):
    source = tmp_path / "numbers.csv"
    source.write_text("1\n22\n")
    materialized, metrics = materialize_with(
        spark.read.text(str(source)), last=F.max("value")
    )
    source.write_text("changed afterwards\n")
    assert metrics == {"last": "22"}
    assert (get_size(materialized).rows, get_size(materialized).extra_bytes) == (
        2,
        {"value": 3},
    )
    assert collect_column(materialized, "value", by="value") == ["1", "22"]
