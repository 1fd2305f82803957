"""Choose the number of tasks for stages that fan out rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

TASK_ROWS_SETTING = "spark.packhouse.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000


def task_count(frame: DataFrame, rows_each: str = "1") -> int:
    """Return the task count for a stage that expands each row of ``frame`` to ``rows_each`` rows.

    ``rows_each`` is a SQL expression. Adaptive query execution sizes tasks by compressed input
    bytes, so it cannot account for the fan-out of a join or an explode. It does not override an
    explicit partition count.
    """
    spark = frame.sparkSession
    output_rows = frame.selectExpr(f"nvl(sum(double({rows_each})), 0)").first()[0]
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(output_rows / rows_per_task)
    )
