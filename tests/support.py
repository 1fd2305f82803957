"""Test helpers to write small registries, read them without Spark and compare rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from packhouse.schema import FEEDS, LATER_EXPORT, STORED_TABLES

TABLES = {table.name: table for table in (*STORED_TABLES, *FEEDS, LATER_EXPORT)}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_file(path, table_name, rows):
    """Write rows (dicts, or tuples in column order) to a Parquet file with the table's schema."""
    table = TABLES[table_name]
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(directory, tables):
    """Write all tables and feeds, leaving unspecified ones empty, and return the directory path."""
    for name in TABLES:
        write_file(f"{directory}/{name}.parquet", name, tables.get(name, []))
    return str(directory)


def read_rows(directory, table_name):
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


def read_tables(directory):
    return {name: read_rows(directory, name) for name in TABLES}


def query_duckdb(directory, query):
    """Run a DuckDB query over views of the directory's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def bag(rows):
    """Return Spark, Arrow or Python rows as a tuple multiset, with floats at 9 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in values
    )


def sorted_column(df, column):
    return sorted(row[column] for row in df.collect())
