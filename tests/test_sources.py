"""Test reading tables, writing outputs, and importing from a database."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from packhouse import Registry, read_table, schema
from packhouse.operators.environments import install_counts
from packhouse.sources.files import Location
from packhouse.sources.output import Output
from packhouse.sources.scratch import (
    scratch_table,
    get_shared_folder,
    short_lived_scratch,
)
from packhouse.sources.tables import SchemaError
from tests.support import read_rows, write_file


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (None, "app_user not found"),
        ({"user_id": [1], "username": ["a"]}, "email is missing"),
        (
            {"user_id": ["1"], "username": ["a"], "email": ["b"]},
            "user_id is string, not bigint",
        ),
    ],
)
def test_read_table_rejects_missing_table_or_schema_mismatch(
    spark, tmp_path, columns, complaint
):
    if columns:
        pq.write_table(pa.table(columns), tmp_path / "app_user.parquet")
    with pytest.raises(SchemaError, match=complaint):
        read_table(spark, tmp_path, schema.USERS)


def test_read_table_accepts_narrower_id_types_and_extra_columns(spark, tmp_path):
    columns = {
        "extra": [0],
        "email": ["b"],
        "username": ["a"],
        "user_id": pa.array([1], "int32"),
    }
    pq.write_table(pa.table(columns), tmp_path / "app_user.parquet")
    assert read_table(spark, tmp_path, schema.USERS).collect() == [(1, "a", "b")]


def test_operators_accept_dataframes_from_any_source(spark):
    installs_df = spark.range(4).selectExpr(
        "1 AS is_active", "id AS version_id", "7L AS env_id"
    )
    assert install_counts(Registry.of({schema.INSTALLS: installs_df})).collect() == [
        (7, 4)
    ]


def test_configured_checkpoint_dir_is_used(spark, tmp_path):
    get_shared_folder(spark)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert get_shared_folder(session) == str(tmp_path)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    outer_df = scratch_table(spark.range(3))
    with short_lived_scratch(spark):
        files = scratch_table(spark.range(3)).inputFiles()
    assert files and not any(Location(spark, file).exists() for file in files)
    assert outer_df.count() == 3


def test_input_dir_is_rejected_as_target(spark, science_dir):
    with pytest.raises(ValueError, match="also an input"):
        Output(spark, f"file:{science_dir}/", "job", [(science_dir, [])])


def test_changed_input_rewrites_output_and_backs_up_previous_table(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    for version in (1, 2):
        write_file(
            f"{source}/conflict_pair.parquet/{version}.parquet", "conflict_pair", []
        )
        output = Output(spark, target, "job", [(source, [schema.CONFLICTS])])
        output.write("result", spark.range(version))
    assert len(read_rows(target, "result")) == 2
    assert pq.read_table(f"{target}/_replaced/result/000001").num_rows == 1


def test_previous_table_is_readable_after_failure_between_renames(
    spark, tmp_path, monkeypatch
):
    write_file(
        tmp_path / "environment_package.parquet", "environment_package", [(1, 2, 1)]
    )
    output = Output(spark, str(tmp_path), "job")
    original_move_to = Location.move_to

    def fail_on_staging_move(source, target):
        if "_staging" in str(source):
            raise OSError("lost")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", fail_on_staging_move)
    with pytest.raises(OSError, match="lost"):
        output.write(schema.INSTALLS, spark.createDataFrame([], schema.INSTALLS.ddl))
    assert output.previous(schema.INSTALLS).collect() == [(1, 2, 1)]
