"""Plan checks: no cartesian or Python evaluation, pruned scans and partial aggregation of the facts."""

from __future__ import annotations

from closewise.operators import ledger, portfolio
from closewise.plans import queries
from closewise.plans import close as close_module
from closewise.plans.close import Close
from closewise.session import materialize
from tests.conftest import data_dir

# Small results are worked on in one task each; these bounds catch shuffles that creep back in.
SUMMARY_JOBS, RANKING_JOBS = 28, 70
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_or_python_before_results_are_stored(spark, monkeypatch):
    """The plans of everything that a close stores, not of reading it back."""
    plans = []

    def keep(df):
        plans.append(executed(df))
        return materialize(df)

    monkeypatch.setattr(close_module, "materialize", keep)
    close = Close.from_folder(spark, data_dir("sf0.001"), through_month=202505)
    plans.append(executed(close.ranking([202504, 202505])))
    assert len(plans) > 5
    assert not [(node, plan) for plan in plans for node in FORBIDDEN if node in plan]


def test_a_close_takes_few_jobs(spark):
    def jobs_of(name):
        spark.sparkContext.setJobGroup(name, name)
        getattr(queries, name)(spark, data_dir("sf0.001")).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs_of("summary_report") <= SUMMARY_JOBS
    assert jobs_of("ranking_report") <= RANKING_JOBS


def test_fact_reductions_prune_columns_push_filters_and_aggregate_partially(spark):
    close = Close.from_folder(spark, data_dir("sf0.001"), through_month=202505)
    moves = executed(ledger.ledger_movements(close.ledger))
    assert "memo" not in moves and "posted_at" not in moves.split("FileScan")[1].split("]")[0]
    assert "transaction_date < 2023-06-01" in moves.replace("#", " ") or "LessThan(transaction_date" in moves
    assert "partial_sum" in moves
    cells = executed(portfolio.loan_cells(close.loans))
    assert cells.count("FileScan") == 4 and "pos_cde" not in cells and "partial_sum" in cells
    assert "LessThanOrEqual(kpi_month,202305)" in cells
