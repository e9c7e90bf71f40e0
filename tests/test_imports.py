"""Text exports come back unchanged; the star schema's relationships are counted right."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closewise.operators import quality
from closewise.plans import jobs
from closewise.session import materialize, run_folder
from closewise.sources import feeds, imports, storage
from tests.conftest import data_dir


def _drop(spark, table):
    for name in (table, f"{table}_rejects"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_import_keeps_every_character_and_sets_bad_records_aside(spark):
    # text made up to be hard to carry
    texts = ['plain', '', None, ' outer space ', 'a "quote", a comma', 'two\nlines', 'cr\r\nlf', "d́ é", "\\N", "null",
             '""']
    rows = [(i, t, Decimal("12345678901234567890.12"), dt.datetime(2023, 1, 2, 3, 4, 5, 600 + i))
            for i, t in enumerate(texts)]
    source = spark.createDataFrame([*rows, (None, None, None, None)],
                                   "id int, memo string, amount decimal(24,2), at timestamp_ntz")
    table = f"import_{uuid.uuid4().hex[:8]}"
    try:
        for _ in range(2):
            path = run_folder(spark, "export")
            imports.export_text(source, path)
            back = imports.import_text(spark, path, source.schema, table)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)
        assert feeds.read_feed(spark, f"default.{table}", source.schema, "table").count() == len(texts) + 1
        counts = {r.column_name: (r.row_count, r.non_null, r.distinct_values)
                  for r in imports.column_counts(spark, [table]).collect()}
        assert counts["memo"] == (12, 10, 10) and counts["amount"] == (12, 11, 1)
        path = run_folder(spark, "export")
        spark.createDataFrame([('"id","memo","amount","at"',), ('"1","good","2.50",',), ('"x1","bad","2.50",',)],
                              "value string").coalesce(1).write.text(path)
        assert [r.memo for r in imports.import_text(spark, path, source.schema, table).collect()] == ["good"]
        assert ["x1" in r.record for r in spark.table(f"{table}_rejects").collect()] == [True]
    finally:
        _drop(spark, table)


def test_columns_are_counted_one_at_a_time(spark, monkeypatch):
    plans = []

    def keep(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(imports, "materialize", keep)
    table = f"import_{uuid.uuid4().hex[:8]}"
    rows = [(1, "a", 0.0), (1, "A", -0.0), (2, "", float("nan")), (2, "", float("nan")), (None, None, None), (None, None, 1.5)]
    try:
        spark.createDataFrame(rows, "id int, memo string, rate double").write.saveAsTable(table)
        spark.createDataFrame([], "id int").write.saveAsTable(f"{table}_rejects")
        counts = imports.column_counts(spark, [table, f"{table}_rejects"])
        assert {tuple(r) for r in counts.collect()} == {(table, "id", 6, 4, 2), (table, "memo", 6, 4, 3), (table, "rate", 6, 5, 3),
                                                        (f"{table}_rejects", "id", 0, 0, 0)}
        # an expanded row holds every column, and a task would keep one for each value of each
        plans.append(counts._jdf.queryExecution().executedPlan().toString())
        assert not [plan for plan in plans if "Expand" in plan]
    finally:
        _drop(spark, table)


def test_one_large_export_is_read_by_several_tasks(spark):
    # text made up to be hard to cut: line breaks, quotes and commas, and values longer than a block
    texts = ['plain', None, 'two\nlines', '"\n"', '\n",\n"', ',"\n,', '"1","like a record",\n"2","and another"', "long\n" * 200, '']
    source = spark.createDataFrame([(i, texts[i % len(texts)], texts[i % 7]) for i in range(300)], "id int, memo string, note string")
    path, size = run_folder(spark, "export"), "spark.sql.files.maxPartitionBytes"
    imports.export_text(source.coalesce(1), path)
    table, before = f"import_{uuid.uuid4().hex[:8]}", spark.conf.get(size)
    try:
        spark.conf.set(size, "4000")
        back = imports.import_text(spark, path, source.schema, table)
        # lines are joined to records once, not for each reader of the rows
        again = imports.read_export(spark, path, source.schema)._jdf.queryExecution().executedPlan().toString()
        assert "InArrow" not in again and "from_csv" not in again
        spark.conf.set(size, before)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)
        assert spark.table(f"{table}_rejects").count() == 0
        assert back.select(F.input_file_name()).distinct().count() > 1
    finally:
        spark.conf.set(size, before)
        _drop(spark, table)


def test_a_damaged_record_does_not_swallow_the_next(spark):
    # records made up for the test: a quote within a value, and a value that is never closed
    lines = ['"id","memo"', '"1","5" pipe"', '"2","good"', '"3","open', '"4","good"', '"5","good"']
    path, table = run_folder(spark, "export"), f"import_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    try:
        back = imports.import_text(spark, path, spark.createDataFrame([], "id int, memo string").schema, table)
        assert {r.id for r in back.collect()} >= {1, 2, 5}
    finally:
        _drop(spark, table)


def test_star_schema_counts_broken_relationships(spark):
    path, out = data_dir("sf0.001"), run_folder(spark, "t-star")
    rows = {(r.fact_table, r.key_column): r for r in jobs.publish_star_schema(spark, path, out_dir=out).collect()}
    assert len(rows) == len(jobs.RELATIONSHIPS)
    staff = [r.sm_email for r in spark.read.parquet(f"{out}/dim_staff").collect()]
    emails = [r.email for r in spark.read.parquet(f"{out}/kpi_asm").collect()]
    got = rows["kpi_asm", "email"]
    assert (got.fact_rows, got.null_keys) == (len(emails), emails.count(None))
    assert got.orphan_rows == sum(e is not None and e not in staff for e in emails)
    assert got.multiplied_rows == sum(staff.count(e) > 1 for e in emails)
    unmapped = spark.read.parquet(f"{out}/fact_txn").where("funding_id = -1").count()
    assert rows["fact_txn", "funding_id"].orphan_rows == unmapped


def test_an_incomplete_import_publishes_nothing(spark):
    path, out = data_dir("sf0.001"), run_folder(spark, "t-month-end")
    business = feeds.load_feeds(spark, path)
    exports = {}
    for name in ("areas",):
        imports.export_text(business.areas, f"{out}-exports/{name}")
        exports[name] = f"{out}-exports/{name}", 9
    try:
        with pytest.raises(ValueError, match="8 of 9"):
            jobs.month_end_run(spark, business, exports, out_dir=out)
    finally:
        _drop(spark, "month_end_areas")
    assert [name for name, _ in storage.entries(spark, out)] == ["run_log"]


def test_every_posting_has_one_fate(spark):
    ledger = spark.createDataFrame(
        [(None, 10, 1, 1), (202506, 10, 1, 2), (202505, -1, 1, 4), (202505, 15, None, 8), (202504, 10, 1, 16), (202504, 10, 1, None),
         (202504, 10, None, 32), (202504, 11, 1, None)], "month_key int, funding_id int, area_key int, amount int")
    ledger = ledger.withColumn("amount", F.col("amount").cast("decimal(24,2)"))
    pooled = spark.createDataFrame([(10, 1), (10, 1), (11, 2)], "report_id int, area_key int")
    found = {tuple(r) for r in quality.posting_fates(ledger, pooled, 202505, (15, 16)).collect()}
    assert found == {("undated", 10, 1, 1), ("later", 10, 1, 2), ("unmapped", -1, 1, 4), ("reported", 15, 1, 8),
                     ("reported", 10, 2, 16), ("lost", 10, 1, 32), ("lost", 11, 1, None)}
