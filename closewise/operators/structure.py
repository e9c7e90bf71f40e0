"""The statement along structures kept as data: where lines roll up, and formulas over lines."""

from __future__ import annotations

import ast
import operator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.operators.statement import POST, PRE, exact_sum

# Every line with each line above it.  A path ends where it would come to a line again.
ANCESTORS_SQL = """
WITH RECURSIVE up(line, above, path) AS (
  SELECT line, line, CAST(array() AS array<int>) FROM {structure}
  UNION ALL
  SELECT up.line, s.parent_line, array_append(up.path, s.parent_line)
  FROM up JOIN {structure} s ON s.line = up.above
  WHERE s.parent_line IS NOT NULL AND NOT array_contains(up.path, s.parent_line))
SELECT line, above, size(path) AS steps FROM up"""


def restructured_statement(leaves: DataFrame, structure: DataFrame) -> DataFrame:
    """``leaves`` summed for every line of ``structure`` (line, parent_line) at or above them, per area.

    A line that is its own ancestor gets one row marked ``in_cycle``, without
    amounts, and nothing rolls up through it.  Of several parents the least counts.
    """
    lines = structure.where(F.col("line").isNotNull()).groupBy(F.col("line").cast("int").alias("line")).agg(
        F.min("parent_line").cast("int").alias("parent_line"))
    up = structure.sparkSession.sql(ANCESTORS_SQL, structure=lines)
    cycles = up.where("line = above AND steps > 0").select("line")
    # a path that enters a cycle never leaves it, so looking at its end is enough
    rolled = up.join(cycles.withColumnRenamed("line", "above"), "above", "left_anti")
    totals = leaves.join(rolled, F.col("report_id") == F.col("line")).groupBy("area_key", "above").agg(
        exact_sum(F.col(PRE)).alias(PRE), exact_sum(F.col(POST)).alias(POST)).select(
            "area_key", F.col("above").alias("report_id"), PRE, POST, F.lit(False).alias("in_cycle"))
    nothing = F.lit(None).cast("double")
    return totals.unionByName(cycles.select(
        F.lit(None).cast("int").alias("area_key"), F.col("line").alias("report_id"), nothing.alias(PRE),
        nothing.alias(POST), F.lit(True).alias("in_cycle")))


# ---------------------------------------------------------------- formulas

OPERATIONS = {ast.Add: operator.add, ast.Sub: operator.sub, ast.Mult: operator.mul, ast.Div: F.try_divide}


@dataclass
class Formula:
    """One formula: its syntax tree and the names in it."""

    line: int
    text: str
    tree: ast.expr = field(init=False)
    names: set = field(init=False)

    def __post_init__(self) -> None:
        self.tree = ast.parse(self.text.strip(), mode="eval").body
        self.column(lambda name: F.lit(0.0))  # refuses anything but arithmetic before a name is looked up
        self.names = {node.id for node in ast.walk(self.tree) if isinstance(node, ast.Name)}

    @property
    def lines(self) -> set:
        """The report lines it names, as L and the line number."""
        return {int(name[1:]) for name in self.names if name[0] == "L" and name[1:].isdigit()}

    @property
    def measures(self) -> set:
        return {name for name in self.names if not (name[0] == "L" and name[1:].isdigit())}

    def column(self, value) -> Column:
        """The formula as a column; ``value(name)`` gives the operands.  A zero divisor gives NULL."""
        def build(node: ast.expr) -> Column:
            match node:
                case ast.BinOp() if type(node.op) in OPERATIONS:
                    return OPERATIONS[type(node.op)](build(node.left), build(node.right))
                case ast.UnaryOp(op=ast.USub()):
                    return -build(node.operand)
                case ast.Constant(value=int() | float() as number):
                    return F.lit(float(number))
                case ast.Name():
                    return value(node.id)
            raise ValueError(f"formula {self.line}: only + - * / and names are allowed in {self.text!r}")

        return build(self.tree)


def in_order(formulas: dict[int, Formula]) -> tuple[list[int], set[int]]:
    """Formulas after those they use, and the ones that depend on themselves."""
    def reached(line: int) -> set:
        found, todo = set(), [line]
        while todo:
            for used in formulas[todo.pop()].lines & formulas.keys() - found:
                found.add(used)
                todo.append(used)
        return found

    uses = {line: reached(line) for line in formulas}
    return sorted(formulas, key=lambda line: (len(uses[line]), line)), {line for line in formulas if line in uses[line]}


def ratio_formulas(summary: DataFrame, drivers: DataFrame, report_lines: DataFrame, formulas: DataFrame) -> DataFrame:
    """Each of ``formulas`` (line, formula) worked out per area, before and after allocation.

    Ln stands for line n of the statement or the result of formula n; other
    names are allocation drivers.  An area has a row if it has every operand.
    A formula over drivers alone has 0 before allocation.  One that depends on
    itself, or names a line that does not exist, has one row with its problem.
    """
    known = {row.line: Formula(row.line, row.formula) for row in formulas.collect()}
    order, cyclic = in_order(known)
    lines = {row[0] for row in report_lines.select("funding_id").collect()}
    problems = {line: "cycle" if line in cyclic else "unknown line" for line, formula in known.items()
                if line in cyclic or formula.lines - lines - known.keys()}
    read = sorted(set().union(*(f.lines for f in known.values())) - known.keys())
    of_line = {n: F.col("report_id") == n for n in read}
    wide = summary.groupBy("area_key").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(is_line, 1)).alias(f"has_L{n}") for n, is_line in of_line.items()],
        *[exact_sum(F.when(is_line, F.col(amount))).alias(f"{amount}_L{n}") for n, is_line in of_line.items()
          for amount in (PRE, POST)])
    measures = sorted(set().union(*(f.measures for f in known.values())))
    table = wide.join(drivers.select("area_key", F.lit(1).alias("has_drivers"), *[F.col(m).cast("double") for m in measures]),
                      "area_key", "full_outer")
    results = []
    for line in order:
        formula = known[line]
        if line in problems or formula.lines & problems.keys():
            # what rests on a formula without a result has none either
            problems.setdefault(line, "")
            continue
        needed = [F.col(f"has_L{n}") > 0 for n in formula.lines] + [F.col("has_drivers") > 0] * bool(formula.measures)
        present = F.lit(True)
        for condition in needed:
            present &= F.coalesce(condition, F.lit(False))

        def amount(kind: str, formula=formula) -> Column:
            return formula.column(lambda name: F.col(name) if name in formula.measures else F.col(f"{kind}_{name}"))

        before = amount(PRE) if formula.lines or not formula.measures else F.lit(0.0)
        table = table.withColumns({f"has_L{line}": present.cast("int"), f"{PRE}_L{line}": before,
                                   f"{POST}_L{line}": amount(POST)})
        results.append(F.when(F.col(f"has_L{line}") > 0, F.struct(
            F.lit(line).alias("report_id"), F.col(f"{PRE}_L{line}").alias(PRE), F.col(f"{POST}_L{line}").alias(POST))))
    schema = f"area_key int, report_id int, {PRE} double, {POST} double, problem string"
    told = summary.sparkSession.createDataFrame(
        [(None, line, None, None, problem) for line, problem in sorted(problems.items()) if problem], schema)
    if not results:
        return told
    found = table.select("area_key", F.explode(F.array_compact(F.array(*results))).alias("r")).select(
        "area_key", "r.*", F.lit(None).cast("string").alias("problem"))
    return found.unionByName(told)
