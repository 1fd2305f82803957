"""Scalability tests for data skew handling and query plan efficiency."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from packhouse import Registry, schema
from packhouse.cli import JOBS
from packhouse.operators import closure, ordering, similarity, skew
from tests.support import bag


def make_skewed_df(session):
    """Return 300 unordered rows, a third of which share one hot key."""
    return session.range(300, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, -1, id % 40) AS key",
        "id * 7919 % 1000 AS place",
        "IF(id % 50 < 4, id, NULL) AS value",
    )


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_global_row_number_spans_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ordering.with_global_row_number(
        make_skewed_df(session), [F.desc("place")], "n"
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    rows = numbered_df.collect()
    assert [row.n for row in rows] == list(range(1, 301))
    assert rows == sorted(rows, key=lambda row: -row.place)


def test_row_number_with_split_hot_key_matches_window_function(splitting_spark):
    df = make_skewed_df(splitting_spark)
    assert skew.hot_keys(df, ["key"]).collect() == [(-1,)]
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("place"))
    )
    assert bag(ordering.with_row_number_per_key(df, ["key"], ["place"], "n")) == bag(
        expected_df
    )


def test_finds_all_hot_keys_above_list_limit(splitting_spark, monkeypatch):
    monkeypatch.setattr(skew, "_LISTED_KEYS", 2)
    df = splitting_spark.range(100).selectExpr("id % 5 AS key")
    assert skew.hot_keys(df, ["key"]).count() == 5


def test_preceding_values_carry_across_all_null_splits(splitting_spark):
    df = make_skewed_df(splitting_spark)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn(
        "seen", F.last("value", ignorenulls=True).over(preceding_window)
    )
    actual_df = ordering.with_preceding_values(
        df, ["key"], ["place"], seen=F.col("value")
    )
    assert bag(actual_df) == bag(expected_df)


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_n_df = ordering.top_n_per_key(make_skewed_df(spark), "key", "place", 2)
    assert "row_number(), 2, Partial" in get_executed_plan(top_n_df, capsys)


def test_join_with_aggregate_uses_skew_join_on_hot_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 9 = 0, id, 0) AS key", "id"
    )
    joined_df = df.join(
        skew.aggregate_for_skew_join(df, ["key"], "min(id) AS first_id"), "key"
    )
    assert "skew=true" in get_executed_plan(joined_df, capsys)


def test_join_with_unique_keys_reuses_aggregate_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys_df = session.range(40, numPartitions=2).toDF("key")
    keys_df.join(
        skew.aggregate_by_key(make_skewed_df(session), ["key"], "count(*) AS size"),
        "key",
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_hub_in_every_group_does_not_cause_join_explosion(spark):
    # Joining the edges from the hub's side would produce 40 billion rows.
    size = 200_000
    members_df = spark.range(1, size + 1).selectExpr(
        "id AS env", "explode(array(0L, id)) AS a"
    )
    edges_df = spark.range(1, size + 1).selectExpr("stack(2, 0L, id, id, 0L) AS (a, b)")
    joined_df = skew.join_linked_within_group(
        members_df, members_df.toDF("env", "b"), edges_df, ["env"], ("a", "b")
    )
    assert joined_df.where("a + b = env").count() == 2 * size


def test_co_install_rules_avoid_pair_explosion_in_large_environments(spark):
    # Four environments contain all packages, which would produce 40 billion pairs. Each package
    # is also in a fifth environment, which it shares with exactly one other package.
    size = 100_000
    versions_df = spark.range(size).selectExpr("id AS version_id", "id AS package_id")
    installs_df = versions_df.selectExpr(
        "explode(array(-1, -2, -3, -4, version_id DIV 2)) env_id", "*"
    )
    tables = {
        schema.VERSIONS: versions_df,
        schema.INSTALLS: installs_df.drop("package_id"),
        schema.DEPENDENCIES: versions_df.toDF(*schema.DEPENDENCIES.key),
    }
    rules_df = similarity.co_install_rules(Registry(tables.get), 5, 0.5, 2)
    assert bag(rules_df.selectExpr("package_id ^ with_package_id", "together")) == {
        (1, 5): size
    }


def test_blast_radius_does_not_enumerate_paths_through_hub(spark):
    # Packages with positive IDs require package 0, which requires those with negative IDs:
    # 2.5 billion paths.
    size = 50_000
    ids_df = spark.range(-size, size + 1)
    tables = {
        schema.PACKAGES: ids_df.toDF("package_id"),
        schema.VERSIONS: ids_df.selectExpr("id AS version_id", "id AS package_id"),
        schema.INSTALLS: ids_df.selectExpr("id AS env_id", "id AS version_id"),
        schema.DEPENDENCIES: ids_df.where("id != 0").selectExpr(
            "greatest(id, 0) AS dependent_version_id",
            "least(id, 0) AS required_package_id",
        ),
    }
    radius_df = closure.package_blast_radius(Registry(tables.get)).drop("package_id")
    assert bag(radius_df) == {
        (0, 1): size,
        (size, size + 1): 1,
        (size + 1, size + 2): size,
    }


def test_blast_radius_does_not_enumerate_paths_within_giant_component(spark):
    # No package is a hub, but the graph is strongly connected: 400 million paths.
    size = 20_000
    ids_df = spark.range(size)
    tables = {
        schema.PACKAGES: ids_df.toDF("package_id"),
        schema.VERSIONS: ids_df.selectExpr("id AS version_id", "id AS package_id"),
        schema.INSTALLS: ids_df.selectExpr("id DIV 2 AS env_id", "id AS version_id"),
        schema.DEPENDENCIES: spark.range(6 * size).selectExpr(
            "id DIV 6 AS dependent_version_id", f"id % {size} AS required_package_id"
        ),
    }
    radius_df = closure.package_blast_radius(Registry(tables.get)).drop("package_id")
    assert bag(radius_df) == {(size, size // 2): size}


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("versions_released_between", "GreaterThanOrEqual(release_date,2025-01-01)"),
        ("environment_contents", "EqualTo(env_id,1)"),
        ("install_counts", "ReadSchema: struct<env_id:bigint>"),
        (
            "installed_packages",
            "ReadSchema: struct<package_id:bigint,package_name:string>",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, small_dir, capsys, job, pushed):
    assert pushed in get_executed_plan(JOBS[job](spark, small_dir), capsys)


@pytest.mark.parametrize(
    "job",
    [
        "active_conflicts",
        "conflicting_requests",
        "environment_health",
        "key_violations",
        "lookalike_package_names",
        "packages_with_most_versions",
        "run_sql",
        "stored_integrity_audit",
        "versions_in_every_environment",
    ],
)
def test_job_runs_without_broadcast_cartesian_product_or_python_udf(
    spark, tangled_dir, capsys, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shuffled_df = JOBS[job](session, tangled_dir)
    plan = get_executed_plan(shuffled_df, capsys)
    assert not [
        operator
        for operator in ("Broadcast", "Cartesian", "Python")
        if operator in plan
    ]
    assert bag(shuffled_df) == bag(JOBS[job](spark, tangled_dir))
