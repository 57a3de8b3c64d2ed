import re

import pytest

from crashlens.datasets.balanced import sample_balanced_casualties
from crashlens.datasets.joined import join_reports
from crashlens.operators.joins import (
    SMALL_TABLE_SETTING,
    HotKeys,
    find_hot_keys,
    join_lookup,
    join_to_parent,
)
from crashlens.plans.preparation import fatal_casualties
from crashlens.schema import JOINED_KEY, Reports
from crashlens.session import session_settings
from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_reports
from tests.comparison import assert_same_rows

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def shuffled(spark):
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        yield spark


@pytest.fixture
def children(shuffled):
    """Skewed child rows: a third have key 0, about a tenth a null key, and the rest unique keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id END AS key"
    return shuffled.range(30_000, numPartitions=24).selectExpr(key_expr)


@pytest.fixture
def parents(shuffled):
    """Parent rows with int keys below 20,000 (child keys are bigint); key 0 is duplicated."""
    return shuffled.range(20_001, numPartitions=2).selectExpr(
        "int(id % 20000) AS key", "id"
    )


def get_query_plan(df, capsys, mode="formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def get_max_partition_fraction(df) -> float:
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return partition_counts_df.selectExpr("max(count) / sum(count)").first()[0]


def test_join_returns_one_row_per_casualty_with_matching_vehicle_and_accident(spark):
    reports = Reports(
        spark.sql("VALUES ('A', 1), ('B', 2), (NULL, 3)").toDF(
            "accident_index", "note"
        ),
        spark.sql("VALUES ('A', 1, 4), ('A', 2, 5), (NULL, 1, 6)").toDF(
            *JOINED_KEY[:2], "note"
        ),
        spark.sql(
            "VALUES ('A', 1, 1, 7), ('A', 1, 2, 8), ('A', 9, 3, 0), (NULL, 1, 4, 0), ('a', 1, 5, 0)"
        ).toDF(*JOINED_KEY, "note"),
    )
    joined_df = join_reports(reports).select(
        *JOINED_KEY, "accident_note", "vehicle_note", "note"
    )
    assert_same_rows(joined_df.collect(), [("A", 1, 1, 1, 4, 7), ("A", 1, 2, 1, 4, 8)])


def test_only_frequent_keys_in_large_tables_are_hot(children):
    assert find_hot_keys(children, ["key"]) == [HotKeys(["key"], {})]
    for predicate, n_hot in (
        ("true", 2),
        ("key IS NOT NULL", 1),
        ("key > 0", 0),
        ("key < 0", 0),
    ):
        (hot_keys,) = find_hot_keys(
            children.filter(predicate), ["key"], small_table_bytes=0
        )
        assert len(hot_keys.lanes) == n_hot


def test_hot_keys_are_found_when_spark_overestimates_the_size(children, parents):
    (hot_keys,) = find_hot_keys(children.join(parents, "key"), ["key"])
    assert len(hot_keys.lanes) == 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(children, parents, how):
    hot_keys = find_hot_keys(children, ["key"], small_table_bytes=0)
    salted_df = join_to_parent(children, parents, ["key"], how, hot_keys)
    assert_same_rows(salted_df.collect(), children.join(parents, "key", how).collect())


def test_salting_distributes_identical_rows_across_partitions(children, parents):
    hot_keys = find_hot_keys(children, ["key"], small_table_bytes=0)
    assert get_max_partition_fraction(children.join(parents, "key")) > 0.6
    assert (
        get_max_partition_fraction(
            join_to_parent(children, parents, ["key"], hot=hot_keys)
        )
        < 0.2
    )


def test_parent_salting_reduces_skew_with_or_without_child_salting(children, parents):
    hot_keys = find_hot_keys(children, ["key"], small_table_bytes=0)
    expected = parents.join(children, "key").collect()
    for child_hot_keys in ([], hot_keys):
        salted_df = join_to_parent(
            parents, children, ["key"], hot=child_hot_keys, hot_parents=hot_keys
        )
        assert_same_rows(salted_df.collect(), expected)
        assert get_max_partition_fraction(salted_df) < 0.2


@pytest.mark.parametrize("accidents_first", [False, True])
@pytest.mark.parametrize("resent", Reports._fields)
@pytest.mark.parametrize("stored", [False, True])
def test_duplicates_in_any_table_do_not_skew_three_way_join(
    shuffled, stored, resent, accidents_first
):
    def make_table(name: str):
        key_expr = "IF(id % 3 = 0, 0, id)" if name == resent else "id"
        df = shuffled.range(30_000, numPartitions=24)
        keyed_df = df.selectExpr(f"string({key_expr})", f"{key_expr} % 2").toDF(
            *JOINED_KEY[:2]
        )
        keyed_df = materialize(keyed_df.coalesce(1), name) if stored else keyed_df
        return keyed_df.select("accident_index") if name == "accidents" else keyed_df

    with session_settings(shuffled, {SMALL_TABLE_SETTING: "0"}):
        joined_df = join_reports(
            Reports(*map(make_table, Reports._fields)), accidents_first
        )
    assert joined_df.count() == 30_000
    assert get_max_partition_fraction(joined_df) < 0.2


def test_aqe_splits_skewed_parent_partition(shuffled, capsys):
    key_expr = "string(IF(id % 3 = 0, 0, id)) AS accident_index"
    unique_keys_df = (
        shuffled.range(100).selectExpr("string(id)", "id % 2").toDF(*JOINED_KEY[:2])
    )
    accidents_df = shuffled.range(60_000, numPartitions=8).selectExpr(
        key_expr, "md5(string(id)) AS note"
    )
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(shuffled, skew_join_settings):
        joined_df = join_reports(Reports(accidents_df, unique_keys_df, unique_keys_df))
        assert len(joined_df.collect()) == 20_066
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(("limit", "broadcast"), [(20_001, True), (20_000, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    children, parents, capsys, limit, broadcast
):
    joined_df = join_lookup(children, parents, ["key"], broadcast_row_limit=limit)
    assert ("BroadcastExchange" in get_query_plan(joined_df, capsys)) == broadcast
    assert_same_rows(
        joined_df.collect(), children.join(parents, "key", "left").collect()
    )


def test_rejects_join_types_that_would_duplicate_unmatched_rows(children, parents):
    with pytest.raises(ValueError, match="inner"):
        join_to_parent(children, parents, ["key"], "full")
    with pytest.raises(ValueError, match="inner"):
        join_to_parent(
            children, parents, ["key"], "left", hot_parents=[HotKeys(["key"], {1: 2})]
        )


def test_user_predicate_is_pushed_down_to_scan(shuffled, small_dir, capsys):
    elderly_df = fatal_casualties(
        shuffled, small_dir, "age_of_casualty > 80 AND speed_limit = 30"
    )
    plan = get_query_plan(elderly_df, capsys)
    assert (
        "GreaterThan(age_of_casualty,80)" in plan and "EqualTo(speed_limit,30)" in plan
    )
    assert "engine_capacity_cc" not in plan
    rows = elderly_df.collect()
    assert rows and all(
        row.age_of_casualty > 80 and row.speed_limit == 30 for row in rows
    )


@pytest.mark.parametrize("partitions", ["200", "20000"])
def test_predicates_are_pushed_down_through_salted_join(
    shuffled, medium_dir, capsys, partitions
):
    salting_settings = {
        SMALL_TABLE_SETTING: "0",
        "spark.sql.shuffle.partitions": partitions,
    }
    with session_settings(shuffled, salting_settings):
        predicate = "label = 0 AND age_of_casualty > 80 AND vehicle_type = 9"
        plan = get_query_plan(fatal_casualties(shuffled, medium_dir, predicate), capsys)
    assert "_child_lane" in plan
    assert (
        "GreaterThan(age_of_casualty,80)" in plan and "EqualTo(vehicle_type,9)" in plan
    )
    pre_shuffle_plan = plan.partition("accidents.parquet")[2].partition("Exchange")[0]
    assert re.search(r"Condition : .*CASE WHEN \(accident_severity", pre_shuffle_plan)


def test_low_frequency_key_is_hot_with_many_shuffle_partitions(spark):
    df = spark.range(200_000).selectExpr("IF(id % 2000 = 0, 0, id) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        (hot_keys,) = find_hot_keys(df, ["key"], small_table_bytes=0)
    assert list(hot_keys.lanes.values()) == [32]


def test_sampling_runs_before_vehicle_join(shuffled, small_dir, capsys):
    plan = get_query_plan(
        sample_balanced_casualties(read_reports(shuffled, small_dir)), capsys, "simple"
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("md5")
