"""Codes and rules looked up in the business tables.

Areas, provinces and account rules are small in practice, so Spark broadcasts
them by their measured size and rows are classified where they are read.  None
of this depends on it: a table too large to broadcast is joined by a shuffle,
in which adaptive execution splits a dominant key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal_map(pairs: list, key_type: str, value_type: str) -> Column:
    """A map column of (key, value) pairs fixed in the code."""
    args = []
    for key, value in pairs:
        args += [F.lit(key).cast(key_type), F.lit(value).cast(value_type)]
    return F.create_map(*args)


def map_value(mapping: Column, key: Column) -> Column:
    """Exact-match lookup; a NULL or unknown key gives NULL."""
    return F.try_element_at(mapping, key)


def look_up(df: DataFrame, wanted: Column, table: DataFrame, key: str, **values: str) -> DataFrame:
    """``df`` with columns of the ``table`` row whose ``key`` equals ``wanted``.

    ``values`` maps each new column to the table's column; an existing column
    of that name is replaced.  A NULL or unknown key gives NULL.  Of several
    rows with one key the one with the least values counts, so no row of
    ``df`` is ever repeated.
    """
    found = table.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.min(F.struct(*[F.col(source).alias(name) for name, source in values.items()])).alias("_found"))
    return (df.withColumn("_wanted", wanted).drop(*values)
            .join(found, F.col("_wanted") == F.col("_key"), "left")
            .select("*", *[F.col(f"_found.{name}").alias(name) for name in values]).drop("_wanted", "_key", "_found"))


def first_matching_rule(df: DataFrame, account: str, rules: DataFrame, out: str, unmatched: int = -1) -> DataFrame:
    """``df`` with the report line of the first account rule that matches, else ``unmatched``.

    ``rules`` has rule_order, funding_id, account_code and account_prefix.  An
    exact rule matches its account code, a prefix rule the first digits of the
    account.  Rules are tried by ascending order, then line.  Each length of
    prefix is one equality join; a bigint has at most 19 digits.
    """
    rank = F.struct("rule_order", "funding_id")
    usable = rules.where(F.col("rule_order").isNotNull() & F.col("funding_id").isNotNull()).withColumn("_rule", rank)
    exact = usable.where(F.col("account_code").isNotNull())
    prefixes = usable.where(F.col("account_code").isNull() & F.col("account_prefix").isNotNull())
    lengths = sorted(r[0] for r in prefixes.select(F.length("account_prefix")).distinct().collect() if r[0] <= 19)
    matched = look_up(df, F.col(account), exact, "account_code", _rule_exact="_rule")
    names = ["_rule_exact"]
    for n in lengths:
        names.append(f"_rule_{n}")
        digits = F.col(account).cast("string")
        start = F.when(F.length(digits) >= n, F.substring(digits, 1, n))
        matched = look_up(matched, start, prefixes.where(F.length("account_prefix") == n), "account_prefix",
                          **{names[-1]: "_rule"})
    first = F.least(names[0], *names)
    return matched.withColumn(out, F.coalesce(first["funding_id"], F.lit(unmatched)).cast("int")).drop(*names)
