"""Declarative data-quality checks.

Each check counts offending rows (or values) over a whole table; zero means
a pass. Row-level checks are counted while a table is written (``watch``) or share
one aggregate pass over it, and all checks of values share another.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sightline.session import materialize

# Tests that each row passes or fails by itself.
ROW_TESTS = ("not_null", "positive_values", "valid_coordinates")


@dataclass
class Check:
    """One declared check.

    ``test`` is one of not_null, unique, accepted_values, relationships,
    positive_values, valid_coordinates. ``column`` may name two columns
    joined by ',' for valid_coordinates. ``parent`` and ``parent_column``
    name the referenced table for relationships.
    """
    table: str
    test: str
    column: str
    severity: str = "error"
    values: tuple = field(default_factory=tuple)
    parent: str | None = None
    parent_column: str | None = None


def _row_condition(chk: Check) -> Column:
    if chk.test == "not_null":
        return F.col(chk.column).isNull()
    if chk.test == "positive_values":
        return F.col(chk.column) <= 0
    lat, lon = chk.column.split(",")
    return ~F.col(lat).between(-90, 90) | ~F.col(lon).between(-180, 180)


def _status(fallos: Column, severity: Column) -> Column:
    return F.when(fallos.isNull(), F.lit("skipped")).when(fallos == 0, F.lit("pass")).otherwise(severity)


def watch(df: DataFrame, name: str, checks: list[Check]) -> tuple[DataFrame, Observation | None]:
    """``df`` with its row-level checks counted by whatever writes it, and where the counts will be."""
    counts = [F.count_if(_row_condition(c)).alias(f"{c.test} {c.column}") for c in checks
              if c.table == name and c.test in ROW_TESTS]
    if not counts:
        return df, None
    seen = Observation(name)
    return df.observe(seen, *counts), seen


def _value_counts(tables: dict[str, DataFrame], columns: set[tuple[str, str]], repeated: set[tuple[str, str]]) -> DataFrame:
    """Rows ``(tabla, columna, valor, n)``: how often each non-NULL value of the given columns occurs.

    Of the columns ``repeated``, which may hold a value for each row, only the values that occur twice or more. Whole
    numbers and the columns' places in a list are counted, since they are much smaller than texts.
    """
    known = sorted(columns)
    parts = []
    for name in sorted({t for t, _ in columns}):
        kinds = dict(tables[name].dtypes)
        def value(c: str) -> Column:
            whole = kinds[c] in ("bigint", "int", "smallint", "tinyint")
            return F.struct(F.lit(known.index((name, c))).alias("de"), (F.col(c) if whole else F.lit(None)).cast("long").alias("numero"),
                            (F.lit(None) if whole else F.col(c)).cast("string").alias("texto"))
        parts.append(tables[name].select(F.explode(F.array(*[value(c) for t, c in known if t == name])).alias("v")).select("v.*"))
    counts = (reduce(DataFrame.unionByName, parts).where("numero is not null or texto is not null")
              .groupBy("de", "numero", "texto").agg(F.count(F.lit(1)).alias("n")))
    once = [i for i, c in enumerate(known) if c in repeated]
    column = F.element_at(F.array(*[F.struct(F.lit(t).alias("tabla"), F.lit(c).alias("columna")) for t, c in known]), F.col("de") + 1)
    return counts.where((F.col("n") > 1) | ~F.col("de").isin(once)).select(
        column.alias("c"), F.coalesce("texto", F.col("numero").cast("string")).alias("valor"), "n").select("c.*", "valor", "n")


def _value_failures(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Report rows of unique checks (values that repeat), accepted values (others that occur) and relationship checks
    (rows without a parent).

    The values of all these columns are counted in one pass per table, and the checks read the stored counts.
    """
    columns = {(c.table, c.column) for c in checks} | {(c.parent, c.parent_column) for c in checks if c.parent}
    needed = {(c.table, c.column) for c in checks if c.test != "unique"} | {(c.parent, c.parent_column) for c in checks if c.parent}
    counts = materialize(_value_counts(tables, columns, columns - needed))
    spec = F.broadcast(spark.createDataFrame(
        [(c.table, c.test, c.column, c.severity, c.parent, c.parent_column, list(c.values)) for c in checks],
        "tabla string, prueba string, columna string, severidad string, padre string, clave string, valores array<string>"))
    one = F.lit(1)
    found = counts.join(spec.where("prueba <> 'relationships'"), ["tabla", "columna"]).where(
        F.when(F.col("prueba") == "unique", F.col("n") > 1).otherwise(~F.array_contains("valores", F.col("valor")))).withColumn("fallos", one)
    parents = counts.select(F.col("tabla").alias("padre"), F.col("columna").alias("clave"), "valor")
    orphans = (counts.join(spec.where("prueba = 'relationships'"), ["tabla", "columna"])
               .join(parents, ["padre", "clave", "valor"], "left_anti").withColumn("fallos", F.col("n")))
    check = ["tabla", "prueba", "columna", "severidad", "padre"]
    rows = [df.select(*check, F.col("fallos").cast("long")) for df in (spec.withColumn("fallos", F.lit(0)), found, orphans)]
    return reduce(DataFrame.unionByName, rows).groupBy(*check).agg(F.sum("fallos").alias("fallos")).drop("padre")


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check],
               watched: dict[str, Observation] | None = None) -> DataFrame:
    """The report: one row per check with its failure count and status.

    A check that needs a table missing from ``tables`` is ``skipped`` and has no
    count. Tables in ``watched`` had their row-level checks counted when they were written.
    """
    missing = [c for c in checks if c.table not in tables or (c.parent and c.parent not in tables)]
    known = [(c, None) for c in missing]
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c in missing or c.test not in ROW_TESTS:
            continue
        if c.table in (watched or {}):
            known.append((c, watched[c.table].get[f"{c.test} {c.column}"]))
        else:
            by_table.setdefault(c.table, []).append(c)
    columns = "tabla string, prueba string, columna string, severidad string, fallos long"
    parts = [spark.createDataFrame([(c.table, c.test, c.column, c.severity, n) for c, n in known], columns)]
    for name, own in by_table.items():
        counts = tables[name].agg(*[F.count_if(_row_condition(c)).alias(f"c{i}") for i, c in enumerate(own)])
        rows = F.explode(F.array(*[F.struct(F.lit(c.test).alias("prueba"), F.lit(c.column).alias("columna"),
                                            F.lit(c.severity).alias("severidad"), F.col(f"c{i}").alias("fallos"))
                                   for i, c in enumerate(own)]))
        parts.append(counts.select(rows.alias("r")).select(F.lit(name).alias("tabla"), "r.*"))
    valued = [c for c in checks if c not in missing and c.test not in ROW_TESTS]
    if valued:
        parts.append(_value_failures(spark, tables, valued))
    return reduce(DataFrame.unionByName, parts).withColumn("estado", _status(F.col("fallos"), F.col("severidad")))


def check_freshness(df: DataFrame, loaded_at: str, as_of, table: str,
                    warn_hours: float = 24, error_hours: float = 50_000) -> DataFrame:
    """Age of the newest row in hours, graded pass / warn / error.

    An empty table (no load time) is an error.
    """
    t = F.lit(as_of).cast("timestamp")
    last = df.agg(F.max(loaded_at).alias("ultima_carga"))
    hours = (F.unix_micros(t) - F.unix_micros(F.col("ultima_carga"))).cast("double") / 3.6e9
    state = (F.when(F.col("ultima_carga").isNull(), F.lit("error"))
             .when(F.col("horas") <= warn_hours, F.lit("pass"))
             .when(F.col("horas") <= error_hours, F.lit("warn"))
             .otherwise(F.lit("error")))
    return (last.select(F.lit(table).alias("tabla"), "ultima_carga", hours.alias("horas"))
            .withColumn("estado", state))
