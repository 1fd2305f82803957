"""Ad hoc SQL over a registry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from packhouse.functions.patterns import rewrite_pattern_matching
from packhouse.functions.text import apply_collation, fold_text_sql
from packhouse.operators.closure import dependency_closure
from packhouse.operators.environments import environment_summary
from packhouse.registry import Registry
from packhouse.schema import CLOSURE, STORED_TABLES

SUMMARY_VIEW = "environment_summary"

# Values for named (``:name``) or positional (``?``) parameter markers.
Parameters = Mapping[str, object] | Sequence[object]

# Temp views are session-scoped, so a query must resolve them before another thread replaces them.
_VIEW_LOCK = RLock()


def define_summary_view(registry: Registry) -> DataFrame:
    """Register the temp view ``environment_summary`` and return its rows."""
    summary = environment_summary(registry)
    with _VIEW_LOCK:
        _with_collated_text(summary).createOrReplaceTempView(SUMMARY_VIEW)
    return summary


def define_views(registry: Registry, closure: DataFrame | None = None) -> None:
    """Register the stored tables, the summary and the optional ``closure`` as temp views.

    String columns use a case- and accent-insensitive collation. Spark's built-in LIKE doesn't
    support it, so queries that don't go through ``run_sql`` can use ``text_like(text, pattern)``.
    """
    for table in STORED_TABLES:
        _with_collated_text(registry[table]).createOrReplaceTempView(table.name)
    spark = define_summary_view(registry).sparkSession
    if closure is None:
        spark.catalog.dropTempView(CLOSURE.name)
    else:
        closure.createOrReplaceTempView(CLOSURE.name)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION text_like(text STRING, pattern STRING) "
        f"RETURNS BOOLEAN RETURN {fold_text_sql('text')} LIKE {fold_text_sql('pattern')}"
    )


def run_sql(
    registry: Registry,
    query: str,
    parameters: Parameters = (),
    closure: DataFrame | None = None,
) -> DataFrame:
    """Run a single Spark SQL query. Commands and invalid queries raise an error.

    Parameters are bound as values, never interpolated into the SQL. LIKE ignores case and accents.
    The view ``dependency_closure`` is the given ``closure``, or is computed if the query names it.
    """
    spark = registry.users.sparkSession
    query = rewrite_pattern_matching(spark, query)
    if closure is None and CLOSURE.name in query.lower():
        closure = dependency_closure(registry)
    bind_values = (
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    )
    with _VIEW_LOCK:
        define_views(registry, closure)
        return _with_plain_text(spark.sql(query, bind_values))


def _with_collated_text(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: apply_collation(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def _with_plain_text(df: DataFrame) -> DataFrame:
    # A query may return duplicate column names, so reference columns by position.
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    string_columns = (
        field.name
        for field in positional_df.schema
        if isinstance(field.dataType, StringType)
    )
    uncollated_df = positional_df.withColumns(
        {name: F.col(name).cast("string") for name in string_columns}
    )
    return uncollated_df.toDF(*df.columns)
