"""Plan properties of every job: no Python evaluation, no cross join, nothing gathered on the driver."""

import pytest

from blotter import jobs
from tests.conftest import data_root

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin", "CollectLimit"]
JOBS = sorted(jobs.available_jobs())


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_forbidden_nodes(spark, name):
    df = jobs.available_jobs()[name](spark, f"{data_root()}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}"
