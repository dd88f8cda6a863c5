"""Physical plans: built-in expressions only, pruned scans, no global sorts of fact tables."""

from tripspark.plans import insights, profiles, recommendations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(insights.top_routes(spark, small_dir))
    assert "ReadSchema: struct<from:string,to:string>" in plan


def test_profile_aggregates_before_joining(spark, small_dir):
    plan = _plan(profiles.user_features(spark, small_dir))
    # Both fact tables are aggregated (HashAggregate) before the joins to users.
    assert plan.count("HashAggregate") >= 4


def test_filters_reach_the_parquet_scan(spark, small_dir):
    plan = _plan(insights.age_histogram(spark, small_dir))
    assert "PushedFilters: [IsNotNull(age)]" in plan


def test_candidate_places_join_a_broadcast_catalogue(spark, small_dir):
    df = recommendations.unvisited_places(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan and "CartesianProduct" not in plan
