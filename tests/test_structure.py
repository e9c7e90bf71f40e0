"""Roll-up along a given structure and ratios from formulas, against the statement and by hand."""

from __future__ import annotations

import pytest

from closewise import config
from closewise.operators.structure import ratio_formulas, restructured_statement
from closewise.plans import queries
from closewise.plans.close import Close
from tests.conftest import data_dir, rows_of

LEAVES = "area_key int, report_id int, amt_dist_ytm_from_gl double, amt_dist_ytm_from_gl_final double"


def test_unchanged_structure_and_formulas_give_the_statement(spark):
    path = data_dir("sf0.001")
    summary = Close.from_folder(spark, path, through_month=202505).summary([202505]).drop("month_key").collect()
    columns = ["area_key", "report_id", "amt_dist_ytm_from_gl", "amt_dist_ytm_from_gl_final"]
    rolled = queries.restructured_statement(spark, path).collect()
    assert not any(r.in_cycle for r in rolled)
    lines = (1, 4, 5, 7, 8, 9)
    assert rows_of([r for r in rolled if r.report_id in lines], columns) == rows_of(
        [r for r in summary if r.report_id in lines], columns)
    ratios = queries.ratio_formulas(spark, path).collect()
    assert rows_of(ratios, columns) == rows_of([r for r in summary if r.report_id in config.RATIO_FORMULAS], columns)


def test_cycles_are_reported_and_stop_the_roll_up(spark):
    leaves = spark.createDataFrame([(1, 10, 1.0, 2.0), (1, 10, 5.0, None), (1, 11, None, None), (2, 12, 7.0, 7.0)], LEAVES)
    lines = spark.createDataFrame([(10, 3), (11, 3), (3, 1), (1, None), (12, 20), (20, 21), (21, 20), (22, 22)],
                                  "line int, parent_line int")
    found = {tuple(r) for r in restructured_statement(leaves, lines).collect()}
    assert found == {(1, 10, 6.0, 2.0, False), (1, 11, None, None, False), (1, 3, 6.0, 2.0, False), (1, 1, 6.0, 2.0, False),
                     (2, 12, 7.0, 7.0, False), (None, 20, None, None, True), (None, 21, None, None, True),
                     (None, 22, None, None, True)}


def formulas(spark, texts):
    summary = spark.createDataFrame([(1, 1, 10.0, 20.0), (1, 2, 0.0, 4.0), (2, 1, 3.0, None)], LEAVES)
    drivers = spark.createDataFrame([(1, 5)], "area_key int, heads long")
    lines = spark.createDataFrame([(1,), (2,), (3,)], "funding_id int")
    table = spark.createDataFrame(list(texts.items()), "line int, formula string")
    return {tuple(r) for r in ratio_formulas(summary, drivers, lines, table).collect()}


def test_formulas_by_hand(spark):
    found = formulas(spark, {50: "L1 / L2", 51: "-(L50 + 1) * 2", 52: "heads * 2", 53: "L1 - heads", 54: "L3 + L1",
                             60: "L61", 61: "L60 + L1", 62: "L60 * 2", 63: "L77 + 1", 64: "L64"})
    assert found == {
        (1, 50, None, 5.0, None), (1, 51, None, -12.0, None), (1, 52, 0.0, 10.0, None), (1, 53, 5.0, 15.0, None),
        *((None, line, None, None, "cycle") for line in (60, 61, 64)), (None, 63, None, None, "unknown line")}


@pytest.mark.parametrize("text", ["__import__('os')", "L1 ** 2", "L1 if L2 else 3", "'a'"])
def test_formulas_hold_nothing_but_arithmetic(spark, text):
    with pytest.raises(ValueError, match="only"):
        formulas(spark, {50: text})
