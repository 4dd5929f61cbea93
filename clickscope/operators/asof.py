"""As-of join: for each moment, the latest earlier event with the same keys.

Time is cut into slots, and every (keys, slot) is ordered by itself, so a
key with a large share of all rows is spread over as many tasks as it has
slots. The last event of each slot is carried into the next slots with
moments by a second, much smaller window over slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_MILLIS = 3_600_000


def latest_before(
    moments: DataFrame, events: DataFrame, keys: Sequence[str], values: Sequence[str], most_millis: int, slot_millis: int = SLOT_MILLIS
) -> DataFrame:
    """``moments`` with ``found``: the latest event at or before each, at most ``most_millis`` earlier, or NULL.

    Both sides hold ``keys`` and ``at_ms``; ``found`` is a struct of at_ms
    and the event's ``values``. Of events at the same instant the one with
    the smallest values counts. A NULL key matches nothing.
    """
    keys = list(keys)
    slot = F.floor(F.col("at_ms") / slot_millis)
    known = events.where(" AND ".join(f"{k} IS NOT NULL" for k in [*keys, "at_ms"]))
    known = (
        known.groupBy(*keys, "at_ms")
        .agg(F.min(F.struct(*values)).alias("_v"))
        .select(*keys, slot.alias("_slot"), "at_ms", F.struct("at_ms", *(F.col(f"_v.{v}").alias(v) for v in values)).alias("_event"))
    )
    asking = moments.withColumn("_slot", slot).withColumn("_asks", F.lit(True))
    # Each slot's last event, seen from the later slots that hold moments.
    slots = known.groupBy(*keys, "_slot").agg(F.max("_event").alias("_event")).unionByName(
        asking.select(*keys, "_slot").distinct(), allowMissingColumns=True
    )
    earlier = Window.partitionBy(*keys).orderBy("_slot").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        slots.withColumn("_event", F.last("_event", ignorenulls=True).over(earlier))
        .where(F.col("_slot") * slot_millis - F.col("_event.at_ms") <= most_millis)
        .distinct()
        .withColumn("at_ms", F.col("_event.at_ms"))
    )
    rows = asking.unionByName(known, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_slot").orderBy("at_ms", F.col("_asks").asc_nulls_first())
    found = F.last("_event", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        rows.withColumn("found", found)
        .where("_asks")
        .withColumn("found", F.when(F.col("at_ms") - F.col("found.at_ms") <= most_millis, F.col("found")))
        .select(*moments.columns, "found")
    )
