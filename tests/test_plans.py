"""Plan shape: no Python over fact rows, no Cartesian products, filters and columns pushed to the scan."""

from __future__ import annotations

from conftest import scale_folder
from trendlens.plans import global_page


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_stays_in_the_jvm(spark):
    plan = plan_text(global_page.top_rank1_terms(spark, scale_folder()))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rank_filter_and_columns_reach_the_scan(spark):
    df = global_page.rank1_term_counts(spark, scale_folder())
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(rank), EqualTo(rank,1)" in plan
    assert "score" not in plan.split("ReadSchema:")[1].split("\n")[0]
