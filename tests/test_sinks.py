"""Publishing primitives on small tables: month replacement, replace-through, rebuild, run log, CSV feeds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from closewise import schemas
from closewise.session import run_folder
from closewise.sources import sinks, storage
from closewise.sources.feeds import read_feed
from tests.conftest import data_dir


def _table(spark, rows):
    return spark.createDataFrame(rows, "month_key int, area_key int, value double")


def _read(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("month_key", "area_key", "value").collect())


def test_replace_month_is_idempotent_and_clears_empty_months(spark):
    out = run_folder(spark, "t-month") + "/t"
    sinks.replace_months(_table(spark, [(1, 1, 1.0), (2, 1, 2.0), (2, 2, 2.5), (3, 1, 3.0)]), out, [1, 2, 3])
    sinks.replace_month(_table(spark, [(2, 7, 9.0)]), out, 2)
    sinks.replace_month(_table(spark, [(2, 7, 9.0)]), out, 2)
    sinks.replace_month(_table(spark, []), out, 3)
    assert _read(spark, out) == [(1, 1, 1.0), (2, 7, 9.0)]


def test_replace_through_month_keeps_later_months(spark):
    out = run_folder(spark, "t-through") + "/t"
    sinks.replace_through_month(_table(spark, [(1, 1, 1.0), (2, 1, 2.0), (3, 1, 3.0)]), out, 3)
    sinks.replace_through_month(_table(spark, [(1, 2, 10.0)]), out, 2)
    assert _read(spark, out) == [(1, 2, 10.0), (3, 1, 3.0)]


def test_replace_table_leaves_nothing_from_earlier_runs(spark):
    out = run_folder(spark, "t-table") + "/t"
    sinks.replace_table(_table(spark, [(1, 1, 1.0), (2, 2, 2.0)]), out, ("month_key",))
    sinks.replace_table(_table(spark, [(2, 3, 3.0)]), out, ("month_key",))
    assert _read(spark, out) == [(2, 3, 3.0)]


def test_run_log_appends_rows(spark):
    out = run_folder(spark, "t-log") + "/log"
    for level in ("INFO", "WARN", "ERROR"):
        sinks.append_run_log(spark, out, "monthly_close", level, f"{level} message")
    rows = spark.read.parquet(out).orderBy("log_time").collect()
    assert [r.log_level for r in rows] == ["INFO", "WARN", "ERROR"]
    assert len({r.id for r in rows}) == 3 and all(r.log_message for r in rows)


def test_csv_feed_reads_like_parquet(spark):
    source = data_dir("sf0.001")
    parquet = read_feed(spark, f"{source}/staff_roster.parquet", schemas.STAFF_ROSTER)
    folder = os.path.join(tempfile.mkdtemp(prefix="closewise-csv-"), "staff_roster.csv")
    parquet.write.option("header", "true").csv(folder)
    csv = read_feed(spark, folder, schemas.STAFF_ROSTER, fmt="csv")
    assert sorted(map(tuple, csv.collect())) == sorted(map(tuple, parquet.collect()))


def _publish(spark, out, rows, months, at=None):
    return sinks.publish({"summary_report": spark.createDataFrame(rows, schemas.SUMMARY_REPORT)}, out, months, at=at)


def _published(spark, out):
    rows = sinks.read_published(spark, out, "summary_report", schemas.SUMMARY_REPORT)
    return sorted((r.month_key, r.area_key, r.amt_dist_ytm_from_gl_final) for r in rows.collect())


def test_the_last_publication_counts_when_the_clock_is_set_back(spark):
    out = run_folder(spark, "t-clock")
    assert _publish(spark, out, [(1, 0, 1, 0.0, 1.0), (2, 0, 1, 0.0, 2.0)], [1, 2], dt.datetime(2025, 6, 2)) == 1
    assert _publish(spark, out, [(1, 0, 1, 0.0, 5.0)], [1], dt.datetime(2025, 6, 1)) == 2
    assert _published(spark, out) == [(1, 0, 5.0), (2, 0, 2.0)]
    # a month that is published without rows is empty from then on
    _publish(spark, out, [], [2])
    assert _published(spark, out) == [(1, 0, 5.0)]


def test_a_taken_commit_number_is_not_taken_twice(spark, monkeypatch):
    out = run_folder(spark, "t-race")
    _publish(spark, out, [(1, 0, 1, 0.0, 1.0)], [1])
    seen, look = [], sinks.storage.entries

    def late(spark, folder):
        """Another writer's view: the first look misses the newest commit."""
        found = look(spark, folder)
        if folder.endswith("/commits") and not seen:
            seen.append(folder)
            return found[:-1]
        return found

    monkeypatch.setattr(sinks.storage, "entries", late)
    assert _publish(spark, out, [(1, 0, 1, 0.0, 2.0)], [1]) == 2
    monkeypatch.undo()
    assert _published(spark, out) == [(1, 0, 2.0)] and len(sinks.commits(spark, out)) == 2


def test_clean_up_keeps_two_publications_and_open_readers(spark):
    out = run_folder(spark, "t-clean")
    tables = {"summary_report": schemas.SUMMARY_REPORT}
    readers = []
    for value in (1.0, 2.0, 3.0):
        rows = spark.createDataFrame([(m, a, 1, 0.0, value) for m in (1, 2) for a in range(8)], schemas.SUMMARY_REPORT)
        sinks.publish({"summary_report": rows.repartition(4)}, out, [1, 2])
        readers.append(sinks.read_published(spark, out, "summary_report", schemas.SUMMARY_REPORT))
    before = _published(spark, out)
    assert sinks.clean_up(spark, out, tables) == []
    assert _published(spark, out) == before
    # both the previous publication and the many small files of the current one can still be read
    assert [sorted({r[4] for r in reader.collect()}) for reader in readers[1:]] == [[2.0], [3.0]]
    stored = {(c.month_key, c.publication) for c in sinks.commits(spark, out)}
    assert stored == {(m, p) for m in (1, 2) for p in (2, 3)}
    last = sinks.current(sinks.commits(spark, out))
    assert all(len(storage.entries(spark, c.folder(out))) == 1 for c in last)
    folders = storage.entries(spark, f"{out}/summary_report")
    assert sinks.clean_up(spark, out, tables) == []
    assert storage.entries(spark, f"{out}/summary_report") == folders


def test_clean_up_leaves_what_others_published(spark, monkeypatch):
    out = run_folder(spark, "t-others")
    for value in (1.0, 2.0, 3.0):
        _publish(spark, out, [(1, 0, 1, 0.0, value)], [1])
    monkeypatch.setattr(sinks, "_OWN_RUNS", set())
    oldest = sinks.commits(spark, out)[0].folder(out)
    assert sinks.clean_up(spark, out, {"summary_report": schemas.SUMMARY_REPORT}) == [oldest]
    assert storage.entries(spark, oldest)
