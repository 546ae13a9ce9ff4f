"""Physical-plan checks for the scoring path: JVM-only expressions and bounded per-query ranking."""

from __future__ import annotations

from table_comparison import data_dir
from nearfare.operators import neighbors as NB
from nearfare.plans import fares


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_path_ranks_without_python_or_pair_shuffle(spark):
    s = fares.fare_split(spark, data_dir("sf0.01"))
    ranked = fares.ranked_rides(s.train, s.test, s.train_rows, s.test_rows, 100, strategy="scan")
    plan = _plan(ranked)
    assert "BroadcastNestedLoopJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan
    # The query side is partitioned by id before the join, so the window needs no exchange of pairs.
    above_join = plan.split("BroadcastNestedLoopJoin")[0]
    assert "Exchange" not in above_join.split("Window")[-1]


def test_grid_path_has_no_python(spark):
    train, test, n_train, n_test = fares.time_split(spark, data_dir("sf0.01"))
    ranked = fares.ranked_rides(train, test, n_train, n_test, 10, strategy="grid")
    plan = _plan(ranked)
    assert "Python" not in plan and "CartesianProduct" not in plan
