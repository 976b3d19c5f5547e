"""Reading physical plans."""

import re

from pyspark.sql import DataFrame
from pyspark.util import PythonEvalType


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan as `explain("formatted")` prints it."""
    utilities = rows.sparkSession.sparkContext._jvm.PythonSQLUtils
    return utilities.explainString(rows._jdf.queryExecution(), "formatted")


def assert_scalable(rows: DataFrame) -> None:
    """The plan has no all-pairs join, no row-at-a-time Python and no window over everything."""
    plan = get_physical_plan(rows)
    assert not re.findall("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.findall(
        rf"\[pythonUDF.*\], {PythonEvalType.SQL_ARROW_BATCHED_UDF}\b", plan
    )
    assert "SinglePartition" not in plan or "Window" not in plan
