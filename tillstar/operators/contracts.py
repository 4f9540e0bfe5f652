"""Table contracts checked as whole-table operators.

Parquet tables cannot enforce keys or ``NOT NULL`` (Spark accepts the
declaration and ignores it), so the rules a database would enforce are
checked here before a load.  Every check returns the violating rows; a load
fails before writing if there are any.

All checks are single scans or partial aggregates.  The foreign-key check
first reduces a table's references to their distinct values (so a hot value,
like the guest member, costs one row per task), finds the orphan values against
the parent ids, and only then picks out the rows holding them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import ntz_literal
from ..schemas import TableContract
from ..session import materialize, scratch_folder
from .ids import assign_ids
from .joins import broadcast_if_small

#: Most bytes of stored orphan values that are broadcast; each takes some ten times as much in memory.
ORPHAN_LIMIT = 8 * 1024 * 1024


def check_not_null(df: DataFrame, table: str, columns: list[str], key: str = "id") -> DataFrame:
    """One row per (row occurrence, required column) that is NULL."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return (df.select(F.col(key).cast("long").alias("row_id"), missing.alias("__missing"))
            .where(F.size("__missing") > 0)
            .select(F.lit(table).alias("table_name"), "row_id", F.explode("__missing").alias("column_name")))


def check_unique(df: DataFrame, table: str, keys: list[str], null_exempt: bool = True) -> DataFrame:
    """Key values held by more than one row, with the number of rows (``copies``).

    Keys holding a NULL are exempt, as NULLs are distinct in a unique index.
    """
    rows = df.select(*keys)
    if null_exempt:
        rows = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    dupes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return dupes.select(F.lit(table).alias("table_name"), *keys, "copies")


def _reference_values(df: DataFrame, references: dict[str, str], *others: Column) -> DataFrame:
    """One row per non-NULL reference: its column, the parent table's name and the value."""
    named = [F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent"),
                      F.col(column).cast("long").alias("value")) for column, parent in references.items()]
    return df.select(*others, F.inline(F.array(*named))).where(F.col("value").isNotNull())


def check_foreign_keys(tables: dict[str, DataFrame], references: dict[str, dict[str, str]],
                       key: str = "id") -> DataFrame:
    """Distinct (table, row, column, value) whose non-NULL value names no row of the parent table.

    ``references`` maps a table's columns to their parent tables.  Each table is
    read twice, however many references it has: for their distinct values, and
    for the rows that hold a value without a parent.  Those values are written
    down in between, so their real size decides whether they are broadcast.
    """
    references = {t: columns for t, columns in references.items() if columns}
    spark = next(iter(tables.values())).sparkSession
    values = reduce(DataFrame.unionByName, [
        _reference_values(tables[t], columns).distinct().withColumn("table_name", F.lit(t))
        for t, columns in references.items()])
    parents = reduce(DataFrame.unionByName, [
        tables[p].select(F.lit(p).alias("parent"), F.col(key).cast("long").alias("value"))
        for p in sorted({p for columns in references.values() for p in columns.values()})])
    orphans = materialize(values.join(parents, ["parent", "value"], "left_anti"), scratch_folder(spark, "orphans"))

    def holders(table: str) -> DataFrame:
        lost = orphans.where(F.col("table_name") == table).select("column_name", "value")
        rows = _reference_values(tables[table], references[table], F.col(key).cast("long").alias("row_id"))
        hits = rows.join(broadcast_if_small(lost, ORPHAN_LIMIT), ["column_name", "value"], "left_semi")
        return hits.select(F.lit(table).alias("table_name"), "row_id", "column_name", "value").distinct()

    return reduce(DataFrame.unionByName, [holders(t) for t in references])


def count_reference_violations(tables: dict[str, DataFrame], table: str, references: dict[str, str],
                               key: str = "id") -> DataFrame:
    """Per reference column: rows with a value (``checked``) and those whose value names no parent row.

    Rows are combined by value before they meet the parents, so a hot value costs one row per task.
    """
    values = _reference_values(tables[table], references).groupBy("column_name", "parent", "value").agg(
        F.count(F.lit(1)).alias("n"))
    parents = reduce(DataFrame.unionByName, [
        tables[p].select(F.lit(p).alias("parent"), F.col(key).cast("long").alias("value")) for p in sorted(set(references.values()))])
    judged = values.join(parents.distinct().withColumn("known", F.lit(True)), ["parent", "value"], "left")
    return judged.groupBy(F.lit(table).alias("table_name"), F.col("column_name").alias("rule")).agg(
        F.sum("n").alias("checked"), F.sum(F.when(F.col("known").isNull(), F.col("n"))).alias("violations"))


def check_lengths(df: DataFrame, table: str, limits: dict[str, int], key: str = "id") -> DataFrame:
    """Distinct (row, column) whose text is longer than its limit, in Unicode characters."""
    over = F.filter(
        F.array(*[F.when(F.char_length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"),
                                                             F.char_length(F.col(c)).alias("length")))
                  for c, n in limits.items()]),
        lambda x: x.isNotNull())
    return (df.select(F.col(key).cast("long").alias("row_id"), over.alias("__over"))
            .where(F.size("__over") > 0)
            .select(F.lit(table).alias("table_name"), "row_id", F.explode("__over").alias("__v"))
            .select("table_name", "row_id", "__v.column_name", F.col("__v.length").cast("int").alias("length"))
            .distinct())


def count_value_violations(df: DataFrame, table: str, required: list[str], limits: dict[str, int],
                           key: str = "id") -> DataFrame:
    """Counts for the rules ``not_null`` and ``length`` from a single scan.

    They equal the row counts of :func:`check_not_null` and :func:`check_lengths`;
    only violating rows are shuffled.  A rule without violations has no row.
    """
    no_length = F.lit(None).cast("int")
    found = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                                                no_length.alias("length"))) for c in required]
    found += [F.when(F.char_length(F.col(c)) > n, F.struct(F.lit("length").alias("rule"), F.lit(c).alias("column_name"),
                                                           F.char_length(F.col(c)).alias("length")))
              for c, n in limits.items()]
    rows = df.select(F.col(key).cast("long").alias("row_id"),
                     F.inline(F.filter(F.array(*found), lambda x: x.isNotNull())))
    each = rows.groupBy("rule", "row_id", "column_name", "length").agg(F.count(F.lit(1)).alias("copies"))
    counted = F.when(F.col("rule") == "not_null", F.col("copies")).otherwise(1)
    return each.groupBy("rule").agg(F.sum(counted).alias("violations")).select(
        F.lit(table).alias("table_name"), "rule", "violations")


def check_decimal_range(df: DataFrame, table: str, column: str, precision: int, scale: int,
                        key: str = "id") -> DataFrame:
    """Rows whose number does not fit ``decimal(precision, scale)`` once rounded to the scale."""
    fitted = F.col(column).try_cast(f"decimal({precision},{scale})")
    return df.where(F.col(column).isNotNull() & fitted.isNull()).select(
        F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_id"),
        F.lit(column).alias("column_name"))


class ContractViolation(RuntimeError):
    """Raised when a load would write rows that break a table contract."""


def assert_no_violations(counts: DataFrame) -> None:
    """Fail when any (table, rule) count is above zero."""
    bad = counts.where(F.col("violations") > 0).collect()
    if bad:
        listed = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in bad)
        raise ContractViolation(f"table contracts violated: {listed}")


def apply_defaults(df: DataFrame, contract: TableContract, load_time: Column) -> DataFrame:
    """Fill columns the insert omitted with their declared defaults.

    Only absent columns are filled; an explicit NULL stays NULL (and then
    fails the required-column check).  ``"now"`` is the load time and
    ``"uuid"`` a random UUID.
    """
    out = df
    for name, default in contract.defaults.items():
        if name in df.columns:
            continue
        if default == "now":
            value = load_time
        elif default == "uuid":
            value = F.expr("uuid()")
        else:
            value = F.lit(default)
        out = out.withColumn(name, value.cast(contract.schema[name].dataType))
    return out


def insert_rows(rows: DataFrame, contract: TableContract, load_time: dt.datetime | str, order_by: str,
                start: int = 1, workspace: str | None = None) -> DataFrame:
    """Rows that give only some columns, completed as the database would insert them.

    Ids run from ``start`` in ``order_by`` order (that column is not part of
    the table and is dropped), omitted columns take their defaults, and the
    result has the table's columns in order.
    """
    when = ntz_literal(load_time)
    with_ids = assign_ids(rows, order_by, start=start, id_col=contract.key, workspace=workspace)
    filled = apply_defaults(with_ids.drop(order_by), contract, when)
    missing = [f.name for f in contract.schema.fields if f.name not in filled.columns]
    for name in missing:
        filled = filled.withColumn(name, F.lit(None).cast(contract.schema[name].dataType))
    return filled.select(*[F.col(f.name).cast(f.dataType) for f in contract.schema.fields])
