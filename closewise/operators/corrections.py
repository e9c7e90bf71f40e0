"""Misspelt province names and the provinces they most likely mean.

Names are compared without case, accents and extra white space.  A name one
character away from a province is found by equality joins: two strings differ by
one added, dropped or replaced character only if they become equal by dropping at
most one character from each.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CHANGES = 1


def _fold(names: pd.Series) -> pd.Series:
    def fold(name: str) -> str:
        plain = (c for c in unicodedata.normalize("NFD", name.casefold()) if not unicodedata.combining(c))
        return " ".join("".join(plain).replace("đ", "d").split())

    return names.map(fold, na_action="ignore")


def folded(name: Column) -> Column:
    """A name without case, accents and outer or repeated white space; for the few distinct names of a feed."""
    return F.pandas_udf(_fold, "string")(name)


def _with_one_dropped(name: Column) -> Column:
    """The name itself and every string it becomes by dropping one character, each once."""
    dropped = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.when(F.length(name) > 0, F.array_distinct(F.array_append(dropped, name))).otherwise(F.array(name))


def repair_province_names(loans: DataFrame, provinces: DataFrame) -> DataFrame:
    """A proposal for every province name of the loans that no province has exactly.

    The nearest province is proposed if it is at most one change away and no
    other is as near; otherwise the proposal is NULL.
    """
    names = loans.where(F.col("pos_city").isNotNull()).groupBy("pos_city").agg(F.count(F.lit(1)).alias("loan_rows"))
    unknown = names.join(provinces.select(F.col("city_name").alias("pos_city")), "pos_city", "left_anti")
    wanted = unknown.withColumn("name", folded(F.col("pos_city")))
    known = provinces.where(F.col("city_name").isNotNull()).select(
        "city_id", "city_name", "area_key", folded(F.col("city_name")).alias("folded"))
    pairs = wanted.withColumn("key", F.explode(_with_one_dropped(F.col("name")))).join(
        known.withColumn("key", F.explode(_with_one_dropped(F.col("folded")))), "key")
    near = pairs.withColumn("changes", F.levenshtein("name", "folded")).where(
        F.col("changes") <= MAX_CHANGES).dropDuplicates(["pos_city", "city_id"])
    # provinces at each distance; of several at the least distance none is proposed
    ranked = near.groupBy("pos_city", "changes").agg(
        F.count(F.lit(1)).alias("provinces"), F.min(F.struct("city_name", "area_key")).alias("province")).groupBy(
            "pos_city").agg(F.min(F.struct("changes", "provinces", "province")).alias("nearest"))
    only = F.when(F.col("nearest.provinces") == 1, F.col("nearest"))
    return unknown.join(ranked, "pos_city", "left").select(
        "pos_city", only["province"]["city_name"].alias("city_name"), only["province"]["area_key"].alias("area_key"),
        only["changes"].alias("changes"), "loan_rows")
