"""Spark settings and helpers for controlling and inspecting physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from ledgerloom.operators.skew import BROADCAST_ROWS_SETTING, TASK_ROWS_SETTING

# Force large-input code paths on small data: no broadcasts or partition coalescing; split hot keys.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    BROADCAST_ROWS_SETTING: "-1",
    TASK_ROWS_SETTING: "1",
}

_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
    r"|Window .*\n.*Sort .*\n(.*ShuffleQueryStage.*\n)?.*Exchange SinglePartition"
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once `df` has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def assert_scalable(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop join, Python UDF or unpartitioned window."""
    match = _UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
    assert not match, f"the plan has {match[0]}"
