"""Column expressions for the action log.

Everything here is a composition of Spark built-ins, so it stays inside
whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, written as one regex
# class that both Java regex and RE2 accept.
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# Name of the "everything else" bucket in the city remark of the area report.
OTHER_CITIES_LABEL = "其他"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_ids(c: Column | str) -> Column:
    """Split comma-joined ids the way Java's ``String.split(",")`` does.

    Trailing empty items are dropped, inner empty items are kept as ``''``,
    items are not trimmed, a text made only of commas names nothing and an
    empty text names one empty id. NULL stays NULL.
    """
    c = _col(c)
    return (
        F.when(c.rlike(r"\A,+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(c, r",+\z", ""), ","))
    )


def action_kind(
    click_category: Column | str = "click_category_id",
    order_ids: Column | str = "order_category_ids",
    pay_ids: Column | str = "pay_category_ids",
) -> Column:
    """'click', 'order', 'pay' or NULL: the one kind a logged action has.

    A row is a click when its click category is set (neither -1 nor NULL),
    else an order when it carries an order list, else a payment when it
    carries a payment list.
    """
    cc, o, p = _col(click_category), _col(order_ids), _col(pay_ids)
    return (
        F.when(cc.isNotNull() & (cc != -1), F.lit("click"))
        .when(o.isNotNull(), F.lit("order"))
        .when(p.isNotNull(), F.lit("pay"))
    )


def kind_categories(kind: Column | str = "kind") -> Column:
    """Category ids (text) named by an action of the given kind, repeats kept."""
    k = _col(kind)
    return (
        F.when(k == "click", F.array(F.col("click_category_id").cast("string")))
        .when(k == "order", split_ids("order_category_ids"))
        .when(k == "pay", split_ids("pay_category_ids"))
    )


def format_percent(ratio: Column | str) -> Column:
    """Ratio as percent text with two decimals, e.g. 1/32 -> '3.12%'.

    Uses the JDK decimal pattern ``0.00%``: the value is multiplied by 100
    and rounded half-even on its exact binary value, so a tiny negative
    number prints as '-0.00%'.
    """
    return F.call_function("format_number", _col(ratio).cast("double"), F.lit("0.00%"))


def normalize_keyword(c: Column | str) -> Column:
    """Search keyword with surrounding Unicode white space removed, lower-cased."""
    trimmed = F.regexp_replace(
        _col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", ""
    )
    return F.lower(trimmed)


STEP_TYPE = "array<struct<step:int,from_page:string,to_page:string,page_flow:string>>"


def funnel_steps(pages: Column | str) -> Column:
    """Adjacent page pairs of a flow as ``array<struct<step, from_page, to_page, page_flow>>``.

    ``pages`` is an array of page ids as text; ``page_flow`` is 'a->b' as written.
    A flow of fewer than two pages has no steps.
    """
    p = _col(pages)
    steps = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(p) - 1, F.lit(1))),
        lambda i: F.struct(
            i.cast("int").alias("step"),
            F.element_at(p, i).alias("from_page"),
            F.element_at(p, i + 1).alias("to_page"),
            F.concat_ws("->", F.element_at(p, i), F.element_at(p, i + 1)).alias("page_flow"),
        ),
    )
    return F.when(F.size(p) >= 2, steps).otherwise(F.array().cast(STEP_TYPE))


TIME_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def text_seconds(c: Column | str) -> Column:
    """Epoch seconds of a 'yyyy-MM-dd HH:mm:ss' text read as UTC; NULL if malformed.

    Pure arithmetic on the text, so the result does not depend on the
    session time zone.
    """
    c = _col(c)
    day = F.substring(c, 1, 10).try_cast("date")
    secs = (
        F.unix_date(day).cast("bigint") * 86400
        + F.substring(c, 12, 2).try_cast("bigint") * 3600
        + F.substring(c, 15, 2).try_cast("bigint") * 60
        + F.substring(c, 18, 2).try_cast("bigint")
    )
    return F.when(c.rlike(TIME_TEXT_PATTERN), secs)


def utc_day_of_millis(ms: Column | str) -> Column:
    """UTC calendar day 'yyyy-MM-dd' of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_col(ms) / 86400000).cast("int")).cast("string")


def utc_instant(c: Column | str) -> Column:
    """A zone-less timestamp's wall clock read as UTC, as a timestamp instant.

    The result does not depend on the session time zone.
    """
    c = _col(c)
    return F.make_timestamp_ltz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.date_part(F.lit("SECOND"), c), F.lit("UTC"),
    )
