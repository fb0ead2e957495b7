"""Plans that hold for large files and large k, on small input with Spark's limits lowered."""

import datetime

import pytest
from pyspark.sql import functions as F

from songlytics.operators import graph
from songlytics.operators.ranking import top_k_per_group
from songlytics.plans.delivery import redelivered_song_lines, weekly_catalog_growth
from songlytics.sources.lines import LINE_SCHEMA, read_delivered_files


@pytest.fixture
def conf(spark):
    """Sets options for one test."""
    before = {}

    def put(key: str, value: str) -> None:
        before.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield put
    for key, value in before.items():
        spark.conf.set(key, value)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_of_a_split_file_are_numbered_without_a_shuffle(spark, tmp_path, conf):
    path = tmp_path / "big.txt"
    path.write_text("".join(f"{i} {'x' * (i % 90)}\n" for i in range(1, 40_001)))
    conf("spark.sql.files.maxPartitionBytes", "200k")
    conf("spark.sql.autoBroadcastJoinThreshold", "500k")
    assert path.stat().st_size > 1_500_000
    lines = read_delivered_files(spark, str(path))
    assert lines.rdd.getNumPartitions() > 4 and "Exchange hashpartitioning" not in plan_of(lines)
    assert lines.count() == 40_000
    assert lines.where(F.split("line", " ")[0].cast("int") != F.col("line_no")).count() == 0


def test_redelivered_lines_are_not_shuffled_by_their_file(spark, tmp_path):
    # Invented lines: the second file repeats one of the first.
    days = [datetime.datetime(2026, 1, day) for day in (1, 2)]
    rows = [(0, "a", 1, "head", days[0]), (1, "a", 2, "one", days[0]), (2, "a", 3, "two", days[0]),
            (3, "b", 1, "head", days[1]), (4, "b", 2, "two", days[1])]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(str(tmp_path / "lines"))
    found = redelivered_song_lines(spark.read.parquet(str(tmp_path / "lines")))
    assert "hashpartitioning(file_name" not in plan_of(found)
    assert [tuple(r) for r in found.collect()] == [("b", 2, "a")]


def test_a_hot_group_is_ranked_in_parts_for_a_large_k(spark):
    rows = spark.range(9000).select(F.when(F.col("id") < 8000, "hot").otherwise("cold").alias("g"),
                                    (F.col("id") % 7).alias("v"), "id")
    top = top_k_per_group(rows, ["g"], [F.desc("v"), "id"], 2000)
    assert plan_of(top).count("Window [") == 2
    got = {g: [r["id"] for r in top.where(F.col("g") == g).orderBy("rank").collect()] for g in ("hot", "cold")}
    assert got["hot"] == sorted(range(8000), key=lambda i: (-(i % 7), i))[:2000]
    assert got["cold"] == sorted(range(8000, 9000), key=lambda i: (-(i % 7), i))


def test_weeks_start_on_monday_in_utc_in_any_time_zone(spark, conf):
    conf("spark.sql.session.timeZone", "America/New_York")
    # Sunday's last second, and Monday's first, in UTC.
    lines = spark.createDataFrame([(i, f"f{i}", 2, "x", None) for i in (0, 1)], LINE_SCHEMA).withColumn(
        "landed_at", F.timestamp_seconds(F.lit(1_767_571_199) + F.col("line_id")))
    weeks = weekly_catalog_growth(lines).select(F.unix_seconds("week"), "n_files").collect()
    assert sorted(map(tuple, weeks)) == [(1_766_966_400, 1), (1_767_571_200, 1)]


def test_rounds_of_connected_components_do_not_broadcast_the_nodes(spark, tmp_path):
    spark.range(1, 9).selectExpr("id AS hi", "id - 1 AS lo").write.parquet(str(tmp_path / "edges"))
    edges = spark.read.parquet(str(tmp_path / "edges"))
    for step in (graph._large_star, graph._small_star):
        assert "SortMergeJoin" in plan_of(step(edges)) and "Broadcast" not in plan_of(step(edges))
    assert {r["component"] for r in graph.connected_components(edges, "hi", "lo").collect()} == {0}
