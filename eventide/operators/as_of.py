"""As-of join: what was in force when something happened.

Every row gets the latest *mark* of its key at or before its own time.  Rows and marks are
put in one order and read through once, so no row is paired with more than one
mark.  Time is cut into slots, and each slot starts with the last mark of those before
it, so a busy key is many small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import floor_div

SLOT_US = 3_600_000_000


def latest_mark(rows: DataFrame, marks: DataFrame, key: str, at: str, mark_at: str, mark: str, slot_us: int = SLOT_US) -> DataFrame:
    """``rows`` with ``mark``, that of ``marks`` with the same ``key`` and the latest ``mark_at``
    at or before ``at``; of equal ones the greatest.  Null if there is none, and for
    rows without key or time.
    """
    known = marks.select(F.col(key).alias("key"), F.unix_micros(mark_at).alias("at"), F.col(mark).alias("mark")).dropna()
    known = known.withColumn("slot", floor_div("at", slot_us))
    own = rows.select(F.col(key).alias("key"), F.unix_micros(at).alias("at"), F.struct(*rows.columns).alias("row"))
    own = own.withColumn("slot", floor_div("at", slot_us))

    # One row for each key and slot: the last mark of it, then of all slots before.
    last = known.groupBy("key", "slot").agg(F.max(F.struct("at", "mark")).alias("last"))
    slots = last.unionByName(own.select("key", "slot").distinct(), allowMissingColumns=True).groupBy("key", "slot").agg(F.max("last").alias("last"))
    before = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("key", "slot", F.last("last", ignorenulls=True).over(before)["mark"].alias("mark")).where("mark is not null")

    together = known.unionByName(carried, allowMissingColumns=True).unionByName(own, allowMissingColumns=True)
    # What is carried in has no time and comes first; of equal times, marks come before rows.
    so_far = Window.partitionBy("key", "slot").orderBy("at", F.col("row").isNotNull(), "mark").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = together.withColumn("found", F.last("mark", ignorenulls=True).over(so_far)).where("row is not null")
    complete = F.col("key").isNotNull() & F.col("at").isNotNull()
    return found.select("row.*", F.when(complete, F.col("found")).alias(mark))
