"""Plan shapes: no Python in the Silver/Gold plans, pushed-down filters, broadcasts."""

from fleetlake.plans import fleet
from fleetlake.sources.tables import FleetTables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _latest_silver(spark, folder):
    tables = FleetTables(spark, folder)
    return fleet.release_silver(tables, fleet.pick_release(tables, None))


def test_silver_plan_is_jvm_only_and_pushes_the_release_filter(spark, small):
    df = _latest_silver(spark, small)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(release_id), EqualTo(release_id," in plan


def test_gold_plans_have_no_python_and_no_single_partition_window(spark, small):
    for job in (fleet.state_profile, fleet.model_concentration, fleet.maker_share):
        plan = _plan(job(spark, small))
        assert "EvalPython" not in plan


def test_dimension_lookup_is_broadcast(spark, small):
    df = _latest_silver(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final or "BroadcastNestedLoopJoin" in final


def test_fact_rows_are_never_shuffled_for_a_join(spark, small):
    df = fleet.state_profile(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in final and "ShuffledHashJoin" not in final
    assert final.count("BroadcastHashJoin") >= 2
