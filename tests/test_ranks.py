"""Distributed company-wide ranks equal a brute-force rank on generated data with ties and NULLs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closewise.functions.ranks import RankSpec, rank_wide, row_numbers
from closewise.session import materialize

SPECS = [RankSpec("x", descending=True, nulls_first=True), RankSpec("y", nulls_first=False, dense=True)]

values = st.one_of(st.none(), st.integers(min_value=-3, max_value=3).map(float))
rows = st.lists(st.tuples(st.sampled_from([1, 2]), values, values), min_size=1, max_size=40)


def brute_rank(group, value, spec):
    """1 + rows (rank) or distinct values (dense) strictly ahead; NULLs tie."""
    def key(v):
        null = v is None
        null_class = (0 if spec.nulls_first else 2) if null else 1
        return (null_class, 0.0 if null else (-v if spec.descending else v))
    mine = key(value)
    ahead = [key(v) for v in group if key(v) < mine]
    return 1 + (len(set(ahead)) if spec.dense else len(ahead))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_rank_wide_matches_brute_force(spark, data):
    records = [(i, m, x, y) for i, (m, x, y) in enumerate(data)]
    df = spark.createDataFrame(records, "id int, month_key int, x double, y double")
    got = {(r.id): (r.rank_x, r.rank_y)
           for r in rank_wide(df, ["id"], ["month_key"], SPECS, materialize, 3).collect()}
    for i, m, x, y in records:
        xs = [r[2] for r in records if r[1] == m]
        ys = [r[3] for r in records if r[1] == m]
        assert got[i] == (brute_rank(xs, x, SPECS[0]), brute_rank(ys, y, SPECS[1]))


def test_row_numbers_follow_the_order(spark):
    records = [(f"e{i % 7}", i) for i in range(50)]
    df = spark.createDataFrame(records, "email string, sm_id int")
    out = row_numbers(df, [F.col("email").asc(), F.col("sm_id").asc()], "n", materialize, 4).collect()
    expected = {key: n + 1 for n, key in enumerate(sorted(records))}
    assert {(r.email, r.sm_id): r.n for r in out} == expected
