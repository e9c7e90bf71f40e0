"""Ledger postings paired with the postings that reverse them.

Two postings can pair if account and analysis code are equal, the amounts are
opposite, and the booking dates lie at most some days apart.  In the order of
date and entry id, each posting takes the earliest one before it that is still
single.

So within one account, analysis code and amount, postings of either sign queue up,
first in, first out, and a day's rest leaves the queue when it is too old.  Which
postings pair thus follows from the number of postings of each sign and day: the
first of a day pair, its last stay single, and the k-th paired posting of one sign
belongs to the k-th of the other.  Only those daily counts are worked through in
order, so a single account, code and amount with very many postings is spread over
its days.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("account_code", "analysis_code", "size")


def pair_counts(days: list[tuple], reach: int) -> list[tuple[int, int]]:
    """How many positive and negative postings of each day find a partner.

    ``days`` are (day number, positive, negative) in order.
    """
    paired = [[0, 0] for _ in days]
    waiting: tuple[deque, deque] = deque(), deque()
    for now, (day, *new) in enumerate(days):
        for side in (0, 1):
            while waiting[side] and day - days[waiting[side][0][0]][0] > reach:
                waiting[side].popleft()
            if new[side]:
                waiting[side].append([now, new[side]])
        while waiting[0] and waiting[1]:
            n = min(waiting[0][0][1], waiting[1][0][1])
            for side in (0, 1):
                first = waiting[side][0]
                paired[first[0]][side] += n
                first[1] -= n
                if not first[1]:
                    waiting[side].popleft()
    return [tuple(p) for p in paired]


def match_reversals(gl: DataFrame, days: int = 31) -> DataFrame:
    """One row per pair: entry_id and amount of the earlier posting, reversal_id of the later, and the days between.

    Rows with the same ``entry_id`` are one posting.  A NULL in account,
    analysis code, amount or date never pairs, nor does an amount of 0.
    """
    postings = gl.where(F.col("analysis_code").isNotNull() & F.col("account_code").isNotNull()
                        & F.col("transaction_date").isNotNull() & (F.col("amount") != 0)).select(
        "entry_id", "account_code", "analysis_code", F.abs("amount").alias("size"), "transaction_date",
        (F.col("amount") < 0).cast("int").alias("side")).dropDuplicates(["entry_id"])
    daily = postings.groupBy(*KEY, "transaction_date").agg(
        F.count(F.when(F.col("side") == 0, 1)).alias("plus"), F.count(F.when(F.col("side") == 1, 1)).alias("minus"))
    number = F.datediff("transaction_date", F.lit("1970-01-01").cast("date"))
    # one entry per day of bookings; keys that were only ever booked one way have nothing to pair
    listed = daily.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct(number.alias("day"), "plus", "minus"))).alias("days"),
        F.sum("plus").alias("plus"), F.sum("minus").alias("minus")).where("plus > 0 and minus > 0")

    def count(column: pd.Series) -> pd.Series:
        return column.map(lambda own: pair_counts([(d["day"], d["plus"], d["minus"]) for d in own], days))

    counts = F.pandas_udf(count, "array<struct<plus:long,minus:long>>")(F.col("days"))
    taken = listed.select(*KEY, F.explode(F.arrays_zip("days", counts.alias("paired"))).alias("d"))
    taken = taken.select(*KEY, F.date_add(F.lit("1970-01-01").cast("date"), F.col("d.days.day")).alias("transaction_date"),
                         F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"d.paired.{name}").alias("paired"))
                                             for side, name in enumerate(("plus", "minus"))])).alias("s")).select(
        *KEY, "transaction_date", "s.*").where("paired > 0")
    earlier = Window.partitionBy(*KEY, "side").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    taken = taken.withColumn("before", F.coalesce(F.sum("paired").over(earlier), F.lit(0)))
    own_day = Window.partitionBy(*KEY, "transaction_date", "side").orderBy("entry_id")
    placed = postings.join(taken, [*KEY, "transaction_date", "side"]).withColumn(
        "place", F.row_number().over(own_day)).where("place <= paired").select(
            *KEY, (F.col("before") + F.col("place")).alias("pair"),
            F.struct("transaction_date", "entry_id", "side").alias("posting"))
    # the k-th of either sign are one pair, so each group holds two postings
    both = placed.groupBy(*KEY, "pair").agg(F.min("posting").alias("first"), F.max("posting").alias("last"))
    first, last = F.col("first"), F.col("last")
    return both.select(
        first["entry_id"].alias("entry_id"), last["entry_id"].alias("reversal_id"), "account_code",
        F.when(first["side"] == 0, F.col("size")).otherwise(-F.col("size")).cast("decimal(24,2)").alias("amount"),
        F.datediff(last["transaction_date"], first["transaction_date"]).alias("days_between"))


def open_postings(gl: DataFrame, pairs: DataFrame) -> DataFrame:
    """The postings of ``gl`` that are in no pair, each once."""
    paired = pairs.select(F.explode(F.array("entry_id", "reversal_id")).alias("entry_id"))
    return gl.dropDuplicates(["entry_id"]).join(paired, "entry_id", "left_anti")
