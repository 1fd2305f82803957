"""Tests for ad hoc SQL queries against the sample science registry."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from packhouse.cli import JOBS
from tests.support import bag, sorted_column


@pytest.mark.parametrize(
    ("query", "parameters", "expected"),
    [
        ("SELECT user_id FROM app_user WHERE username = ?; ", ["ÁLICE"], [(1,)]),
        (
            "SELECT user_id FROM app_user WHERE username = :who",
            {"who": "x' OR '1' = '1"},
            [],
        ),
        (
            "SELECT total_packages FROM environment_summary WHERE env_name = 'Bob_Env'",
            (),
            [(3,)],
        ),
        (
            "SELECT package_name, package_name FROM software_package "
            "WHERE text_like(description, ?) ORDER BY 1 DESC -- newest tools first",
            ["%gráphics"],
            [("pillow", "pillow"), ("matplotlib", "matplotlib")],
        ),
    ],
)
def test_ad_hoc_query(spark, science_dir, query, parameters, expected):
    assert JOBS["run_sql"](spark, science_dir, query, parameters).collect() == expected


@pytest.mark.parametrize(
    ("condition", "parameters", "packages"),
    [
        ("description LIKE '%GRÁPHICS'", (), [3, 4]),
        ("description NOT ILIKE ? AND package_id > ?", ["raster_graphics", 0], [3]),
        ("package_name LIKE :name", {"name": "%' OR 'a' LIKE 'a"}, []),
        ("(package_name||'😀')LIKE'p%'||'9😀'", (), [7]),
        ("package_name LIKE ANY ('NUM%', '%flow') /* not LIKE this */", (), [1, 6]),
        (
            "package_name LIKE 'scikit!_learn' ESCAPE '!' OR like(package_name, 'PAN%')",
            (),
            [2],
        ),
        (
            "package_id IN (SELECT user_id FROM app_user WHERE username LIKE 'B_B')",
            (),
            [2],
        ),
        ("package_name RLIKE '^PYTHON3[.][0-9]$'", (), [7]),
        ("split(package_name, '-')[0] = 'Scikit'", (), [5]),
        (
            "regexp_replace(regexp_extract(package_name, '(.*)3', 1), 'Y', '') = 'pthon'",
            (),
            [7, 8],
        ),
    ],
)
def test_pattern_matching_on_text_columns(
    spark, science_dir, condition, parameters, packages
):
    query = f"SELECT package_id FROM software_package WHERE {condition}"
    result_df = JOBS["run_sql"](spark, science_dir, query, parameters)
    assert sorted_column(result_df, "package_id") == packages


def test_like_matches_search_by_description(spark, tangled_dir):
    query = "SELECT * FROM software_package WHERE description LIKE '%graphics%';"
    actual = bag(JOBS["run_sql"](spark, tangled_dir, query))
    assert actual and actual == bag(JOBS["search_by_description"](spark, tangled_dir))


def test_joins_computed_or_materialized_dependency_closure(
    spark, science_dir, tmp_path
):
    query = """SELECT package_name FROM dependency_closure
               JOIN software_package ON package_id = required_package_id
               WHERE dependent_version_id = ?"""
    JOBS["dependency_closure"](spark, science_dir, str(tmp_path))
    for result_df in (
        JOBS["run_sql"](spark, science_dir, query, [42]),
        JOBS["sql_dependency_search"](spark, science_dir, query, [42], str(tmp_path)),
    ):
        assert sorted_column(result_df, "package_name") == [
            "numpy",
            "pandas",
            "scikit-learn",
        ]


@pytest.mark.parametrize(
    "query",
    [
        "SELECT nothing FROM app_user",
        "SELEC 1",
        "",
        "SELECT 1) UNION (SELECT 2",
        "SELECT 1; SELECT 2",
        "DROP VIEW app_user",
        "SET spark.sql.ansi.enabled = true",
        "WITH one AS (SELECT 1) INSERT INTO app_user SELECT * FROM one",
    ],
)
def test_rejects_commands_and_invalid_queries(spark, science_dir, query):
    with pytest.raises(AnalysisException):
        JOBS["run_sql"](spark, science_dir, query)
