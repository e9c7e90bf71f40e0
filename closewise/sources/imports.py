"""Import of text exports into typed catalog tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from closewise.session import materialize, run_folder

# An export is delimited text with a header line, every value in quotes (doubled
# inside) but NULL, which is left out; empty text is a pair of quotes.
TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": TIMES}
# What the reader takes for a value that is left out; it never leaves the reader.
MISSING = "\u0001missing\u0001"
RECORD = "_record"
SINGLE = "_single"

# A line at whose end a quoted value is still open, if none was open at its start.  What follows a closing quote
# belongs to the value up to the next comma, as for the CSV reader.  No part is ever tried twice.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
LEFT_OPEN = rf'\A(?:(?:{QUOTED}"[^,]*+|[^",][^,]*+|),)*+{QUOTED}\Z'
LINE = "file long, block long, line long, opens boolean, text string"


def export_text(df: DataFrame, path: str) -> None:
    """Write ``df`` in the format that ``import_text`` reads."""
    def quoted(field: StructField) -> Column:
        value = F.col(field.name)
        text = F.date_format(value, TIMES) if isinstance(field.dataType, TimestampNTZType) else value.cast("string")
        return F.when(value.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')),
                                                                   F.lit('"')))

    header = ",".join(f'"{name}"' for name in df.columns)

    def with_header(batches):
        for k, batch in enumerate(batches):
            if not k:
                yield pa.RecordBatch.from_arrays([pa.array([header])], schema=batch.schema)
            yield batch

    lines = df.select(F.concat_ws(",", *[quoted(field) for field in df.schema.fields]).alias("value"))
    lines.mapInArrow(with_header, "value string").write.text(path)


def _stays_open(line: dict) -> bool:
    """Whether a value that is open at the start of the line, or a later one, is open at its end."""
    return re.match(LEFT_OPEN, '"' + line["text"]) is not None


def _joined(lines: Iterable[dict]) -> Iterator[list[dict]]:
    """The lines of each record; the first line starts one, the last record may be left open."""
    record, is_open = [], False
    for line in lines:
        record.append(line)
        is_open = _stays_open(line) if is_open else line["opens"]
        if not is_open:
            yield record
            record = []
    if record:
        yield record


def _as_record(lines: list[dict]) -> dict:
    return {**lines[0], "text": "\n".join(line["text"] for line in lines)}


def _records_of_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each block of a file to records, with ``whole`` true.

    Lines that may belong to a record of the block before or after stay single,
    with ``whole`` false: those up to the first line after which no value is open
    however the block began, and those of a record still open at its end.
    """
    # ``settled`` once a record is known to start; until then ``is_open`` may be None for not known
    place, number, record, is_open, settled = None, 0, [], False, True
    for batch in batches:
        files, blocks, opens = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("file", "block", "opens"))
        starts = np.append(True, (files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1]))[:len(files)]
        special = np.append(np.flatnonzero(starts | opens), len(files))
        parts, at = [], 0
        while at < len(files):
            if starts[at] and (files[at], blocks[at]) != place:
                parts.append(_batch(record, whole=False))
                place, number, record, settled = (files[at], blocks[at]), 0, [], bool(blocks[at] == 0)
                is_open = False if settled else None
            if settled and not record and not opens[at]:
                # lines that are records, up to the next that opens one or starts a block
                end = int(special[np.searchsorted(special, at, "right")])
                lines = batch.slice(at, end - at).set_column(2, "line", pa.array(np.arange(number, number + end - at)))
                parts.append(lines.append_column("whole", pa.repeat(True, end - at)))
                at, number = end, number + end - at
                continue
            line = {**batch.slice(at, 1).to_pylist()[0], "line": number}
            at, number = at + 1, number + 1
            if is_open is None:
                is_open = line["opens"] if line["opens"] == _stays_open(line) else None
            else:
                is_open = _stays_open(line) if is_open else line["opens"]
            if not settled:
                parts.append(_batch([line], whole=False))
                settled = is_open is False
                continue
            record.append(line)
            if not is_open:
                parts.append(_batch([_as_record(record)], whole=True))
                record = []
        yield from pa.Table.from_batches([part.cast(_RECORDS) for part in parts], _RECORDS).combine_chunks().to_batches()
    yield _batch(record, whole=False)


def _batch(lines: list[dict], whole: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{**line, "whole": whole} for line in lines], schema=_RECORDS)


_LINES = pa.schema([("file", pa.int64()), ("block", pa.int64()), ("line", pa.int64()), ("opens", pa.bool_()),
                    ("text", pa.string())])
_RECORDS = _LINES.append(pa.field("whole", pa.bool_()))


def _records_across_blocks(lines: pa.Table) -> pa.Table:
    """Join the single lines of one file to records; there are a few for each of its blocks."""
    ordered = lines.select(_LINES.names).sort_by([("block", "ascending"), ("line", "ascending")]).to_pylist()
    return pa.Table.from_pylist([_as_record(record) for record in _joined(ordered)], schema=_LINES)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the export at ``path``, with ``RECORD`` the text of those that do not fit ``schema``.

    Spark's reader takes a file with line breaks in its values whole, in one
    task.  Here a file is read in blocks, whose lines are joined to records first.
    The rows are stored, so that reading them again parses nothing again.
    """
    with_record = StructType([*schema.fields, StructField(RECORD, StringType())])
    options = {**FORMAT, "multiLine": "true", "nullValue": MISSING, "emptyValue": "", "columnNameOfCorruptRecord": RECORD,
               "mode": "PERMISSIVE"}

    row = F.from_csv("text", with_record.simpleString(), options).alias("row")
    is_row = ((F.col("block") != 0) | (F.col("line") != 0)) & (F.col("text") != "")  # not the header line
    text = spark.read.option("lineSep", FORMAT["lineSep"]).text(path)
    lines = text.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.lit(0).cast("long").alias("line"), F.col("value").rlike(LEFT_OPEN).alias("opens"), F.col("value").alias("text"))
    records = lines.mapInArrow(_records_of_blocks, f"{LINE}, whole boolean").where(~F.col("whole") | is_row)
    single = F.when(~F.col("whole"), F.struct(*_LINES.names)).alias(SINGLE)
    stored = materialize(records.select(single, F.when(F.col("whole"), F.col("text")).alias("text")).select(SINGLE, row)
                         .select(SINGLE, "row.*"))
    # asked of a value and not of the struct, so that Parquet skips pages without single lines
    single_lines = stored.where(F.col(f"{SINGLE}.text").isNotNull()).select(f"{SINGLE}.*")
    across = materialize(single_lines.groupBy("file").applyInArrow(_records_across_blocks, LINE).where(is_row).select(row)
                         .select("row.*"))
    return stored.where(F.col(SINGLE).isNull()).drop(SINGLE).unionByName(across)


def import_text(spark: SparkSession, path: str, schema: StructType, table: str) -> DataFrame:
    """Rebuild the catalog table ``table`` from the export at ``path`` and read it back.

    Text stays as it is, line breaks and outer white space included.  Records
    that do not fit the types go, with their text, to ``<table>_rejects``.  Both
    tables lie in new folders below the session's shared folder, so an import
    never meets files of an earlier one.
    """
    folder = run_folder(spark, f"tables/{table}")
    rows = read_export(spark, path, schema)
    rows.where(F.col(RECORD).isNull()).drop(RECORD).write.mode("overwrite").saveAsTable(table, path=f"{folder}/rows")
    rows.where(F.col(RECORD).isNotNull()).select(F.col(RECORD).alias("record")).write.mode("overwrite").saveAsTable(
        f"{table}_rejects", path=f"{folder}/rejects")
    return spark.table(table)


def column_counts(spark: SparkSession, tables: list) -> DataFrame:
    """Rows, values and different values of every column, to compare an import with its source.

    Each column is grouped in a pass that reads it alone, so a task holds the
    different values of one column at a time and not those of all together.
    The few counts of a table are stored before the next one is read, which
    keeps the plans small.
    """
    return reduce(DataFrame.union, [materialize(_column_counts(spark.table(table))).select(F.lit(table).alias("feed"), "*")
                                    for table in tables])


def _column_counts(df: DataFrame) -> DataFrame:
    # a group without rows for each column, so that those of an empty table are listed too
    groups = [df.sparkSession.createDataFrame([(column, False, 0) for column in df.columns],
                                              "column_name string, is_value boolean, rows long").coalesce(1)]
    groups += [df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(column).alias("column_name"), F.col("value").isNotNull().alias("is_value"), "rows") for column in df.columns]
    return reduce(DataFrame.union, groups).groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("is_value"), F.col("rows")).otherwise(0)).alias("non_null"),
        F.count_if("is_value").alias("distinct_values"))
