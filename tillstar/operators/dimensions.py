"""Set-based get-or-create for star-schema dimensions.

A staging row inserts its natural key into each dimension unless the key is
already there, and the fact row points at that key's dimension id.  Done one
row at a time that is five index probes per row; here it is one aggregate and
a few joins per batch:

1. a staging row whose natural key holds a NULL becomes its own dimension row
   with its staging id (NULLs never compare equal, so such keys never merge);
2. the other rows are grouped by key; ``min(id)`` and the attributes of that
   same row (``min_by``) form the candidate row, so the first staged row fixes
   the attributes;
3. candidates left-join the current dimension on plain equality: a match keeps
   its id, attributes and ``created_at`` and only gets a new ``updated_at``;
4. the fact's foreign key is the matched or new id of the row's key, or the
   row's own staging id when the key holds a NULL.

With fresh tables a dimension id therefore equals the staging id of the first
row with that key, whatever the batch split.  The grouping is a partial
aggregate, so a hot key (one company holding 40% of purchases) is combined in
each map task before the shuffle.

Step 2 for all dimensions needs one scan of the batch: ``first_rows`` stores the
few rows that can be a key's first, and every dimension is made from those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import DIM_COMPANIES, DimensionSpec
from ..session import materialize


def any_null(cols: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def first_rows(batch: DataFrame, specs: tuple[DimensionSpec, ...], path: str) -> dict[str, DataFrame]:
    """By dimension name, the smallest (``id``) and largest (``last_id``) staging id of each combination of its columns.

    The columns are the dimension's keys and attributes, and the company's key where the
    dimension points at a company.  A key that holds a NULL counts as missing whole, so
    such rows are one combination, not many.  One scan of ``batch`` finds all of them for all
    ``specs`` and stores them at ``path``.
    """
    sets = {spec.name: [*spec.keys, *spec.attrs, *(DIM_COMPANIES.keys if spec.company_attrs else ())] for spec in specs}
    columns = list(dict.fromkeys(c for names in sets.values() for c in names))
    keys = {c: F.when(~any_null(spec.keys), F.col(c)) for spec in specs for c in spec.keys}
    grouped = batch.withColumns(keys).groupingSets(list(sets.values()), *columns).agg(
        F.min("id").alias("id"), F.max("id").alias("last_id"), F.grouping_id().alias("__left_out"))
    stored = materialize(grouped, path)
    # A grouping id is a binary number with a digit for each column: 1 where the set leaves it out.
    left_out = {name: int("".join("0" if c in names else "1" for c in columns), 2) for name, names in sets.items()}
    return {name: stored.where(F.col("__left_out") == left_out[name]).select("id", "last_id", *names) for name, names in sets.items()}


def upsert_dimension(batch: DataFrame, existing: DataFrame | None, spec: DimensionSpec,
                     load_time: Column, keyless: DataFrame | None = None) -> DataFrame:
    """New and touched dimension rows for one batch of staging rows.

    ``batch`` holds the staging ``id``, the spec's keys and attributes, and
    for each ``company_attrs`` column the company dimension id of that row
    (already resolved).  ``existing`` is the current dimension (``id``, keys,
    attributes, ``created_at``, ``updated_at``) or None for an empty warehouse.
    Returns rows with the dimension's columns and ``is_new``: every row created by
    this batch plus every existing row whose key the batch meets again (with the
    new ``updated_at``).  When ``batch`` has only the first row of each key, rows with a
    NULL in their key are taken from ``keyless``.
    """
    keys = list(spec.keys)
    carried = list(spec.attrs) + list(spec.company_attrs)
    keyed = batch.where(~any_null(spec.keys))
    if carried:
        groups = keyed.groupBy(*keys).agg(
            F.min("id").alias("id"),
            F.min_by(F.struct(*carried), F.col("id")).alias("__first"),
        ).select("id", *keys, *[F.col(f"__first.{c}").alias(c) for c in carried])
    else:
        groups = keyed.groupBy(*keys).agg(F.min("id").alias("id"))
    own = (batch if keyless is None else keyless).where(any_null(spec.keys)).select("id", *keys, *carried)
    columns = ["id", *keys, *carried]
    if existing is None:
        fresh = groups.unionByName(own)
        return fresh.select(*columns, load_time.alias("created_at"), load_time.alias("updated_at"), F.lit(True).alias("is_new"))
    old = existing.select(*[F.col(c).alias(f"__old_{c}") for c in ["id", *keys, *carried, "created_at"]])
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"__old_{k}") for k in keys])
    matched = groups.join(old, cond, "left")
    hit = F.col("__old_id").isNotNull()
    merged = matched.select(
        F.when(hit, F.col("__old_id")).otherwise(F.col("id")).alias("id"),
        *[F.col(k) for k in keys],
        *[F.when(hit, F.col(f"__old_{c}")).otherwise(F.col(c)).alias(c) for c in carried],
        F.when(hit, F.col("__old_created_at")).otherwise(load_time).alias("created_at"),
        load_time.alias("updated_at"),
        (~hit).alias("is_new"),
    )
    fresh_own = own.select(*columns, load_time.alias("created_at"), load_time.alias("updated_at"), F.lit(True).alias("is_new"))
    return merged.unionByName(fresh_own)


def key_map(dim_batch: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Natural key to dimension id, for keys without NULLs."""
    return dim_batch.where(~any_null(spec.keys)).select(
        F.col("id").alias(f"__{spec.name}_id"), *[F.col(k).alias(f"__{spec.name}_{k}") for k in spec.keys]
    )


def resolve_key(batch: DataFrame, keymap: DataFrame, spec: DimensionSpec, out: str,
                join=None) -> DataFrame:
    """Add ``out``: the dimension id of each row's key, or the row's own id when
    the key holds a NULL (that row made its own dimension row)."""
    cond = reduce(lambda a, b: a & b,
                  [F.col(k) == F.col(f"__{spec.name}_{k}") for k in spec.keys])
    joiner = join or (lambda left, right, c: left.join(right, c, "left"))
    joined = joiner(batch, keymap, cond)
    resolved = joined.withColumn(out, F.coalesce(F.col(f"__{spec.name}_id"), F.col("id")))
    return resolved.drop(f"__{spec.name}_id", *[f"__{spec.name}_{k}" for k in spec.keys])
