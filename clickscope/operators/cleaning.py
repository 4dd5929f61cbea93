"""Bringing the raw action log into the form that daily reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.sources.tables import ACTION_COLUMNS

NO_CLICK = -1
# Copies of an action agree in these too; few other actions do.
COPY_KEYS = ["date", "session_id", "action_time", "page_id"]
ROWS_PER_TASK = 500_000


def tasks_for(actions: DataFrame) -> int:
    """How many tasks keep each one's share of ``actions`` small, however many there are."""
    return max(actions.sparkSession.sparkContext.defaultParallelism, -(-actions.count() // ROWS_PER_TASK))


def unify_actions(actions: DataFrame) -> DataFrame:
    """Actions under the day they happened, with -1 for 'no click'; copies stay.

    Rows that landed a day late move to the day of their action time. All
    other values stay as they are.
    """
    changed = {
        "date": F.substring("action_time", 1, 10),
        **{c: F.coalesce(c, F.lit(NO_CLICK).cast("bigint")) for c in ("click_category_id", "click_product_id")},
    }
    return actions.select(*ACTION_COLUMNS).withColumns(changed)


def clean_actions(actions: DataFrame) -> DataFrame:
    """Every action once, in the form of :func:`unify_actions`, in order of days from task to task.

    Rows then equal in all columns (NULL equal to NULL) are one action, and
    cleaning twice changes nothing. The one shuffle brings copies together
    and leaves few days to each task, as writing by date needs it.
    """
    return unify_actions(actions).repartitionByRange(tasks_for(actions), *COPY_KEYS).distinct()
