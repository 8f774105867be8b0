"""Physical plans of the flagship: one shuffle, no Python, a pruned scan."""

from __future__ import annotations

import re

from meterflow.plans import averages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, tables):
    plan = _plan(averages.plug_averages(spark, tables))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_avg" in plan
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scan is not None
    columns = {c.split("#")[0] for c in scan.group(1).split(",")}
    assert columns == {"id", "timestamp", "value", "property", "plug_id", "household_id", "house_id"}
