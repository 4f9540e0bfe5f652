"""Erasing members who ask to be forgotten, while sales figures stay as they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..operators.joins import broadcast_if_small
from ..session import materialize

#: Tables whose rows need a member and so go with them, and the column that names the member.
REMOVED = {"members": "id", "coupon_grants": "customer_id", "point_moves": "customer_id"}
#: Tables whose rows stay, without the member's id.
BLANKED = {"purchases": "customer_id", "staging": "transaction_customer_id"}


def _address(column: str) -> F.Column:
    return F.lower(strip_space(F.col(column)))


def erase_members(tables: dict[str, DataFrame], requests: DataFrame, target: str) -> DataFrame:
    """Write each of the five tables below ``target`` as it is after the erasure.

    ``requests`` has one column ``email``.  Everyone signed up under a requested address is
    erased, ignoring case and surrounding white space.  Returns ``table_name, row_id,
    action`` for every row touched, copies of a row once.
    """
    asked = requests.select(_address("email").alias("__asked")).where("__asked is not null").distinct()
    found = tables["members"].join(broadcast_if_small(asked), _address("email") == F.col("__asked"), "left_semi")
    # Stored, so that its real size decides how the large tables meet it.
    gone = materialize(found.select(F.col("id").alias("__gone")).where("__gone is not null").distinct(), f"{target}/erased")
    gone = broadcast_if_small(gone)
    touched = []
    for action, columns in (("removed", REMOVED), ("blanked", BLANKED)):
        for name, column in columns.items():
            rows = tables[name]
            names_gone = F.col(column) == F.col("__gone")
            if action == "removed":
                after = rows.join(gone, names_gone, "left_anti")
            else:
                kept = F.when(F.col("__gone").isNull(), F.col(column)).alias(column)
                after = rows.join(gone, names_gone, "left").select(*[kept if c == column else c for c in rows.columns])
            after.write.mode("overwrite").parquet(f"{target}/{name}")
            hit = rows.select("id", column).join(gone, names_gone, "left_semi")
            touched.append(hit.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.lit(action).alias("action")).distinct())
    return reduce(DataFrame.unionByName, touched)
