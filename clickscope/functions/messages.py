"""Decoding and encoding of ad-click messages.

A message is the text ``ts,area,city,user_id,ad_id``: ``ts`` is the click
time in epoch milliseconds, the other four fields are kept as untrimmed
text. Extra trailing fields are ignored; there is no quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickscope.functions.columns import utc_day_of_millis

# Reject reasons, in the order the checks run.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"

MESSAGE_FIELDS = 5
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# Largest |ts| in milliseconds that still maps to a representable instant.
_MAX_ABS_MILLIS = (2**63 - 1) // 1000


def _fields(msg: Column) -> Column:
    return F.split(msg, ",", -1)


def reject_reason(msg: Column | str = "msg_value") -> Column:
    """Why a message cannot be decoded, or NULL when it can."""
    msg = F.col(msg) if isinstance(msg, str) else msg
    fields = _fields(msg)
    first = F.element_at(fields, 1)
    ts = first.try_cast("bigint")
    return (
        F.when(msg.isNull() | (F.size(fields) < MESSAGE_FIELDS), F.lit(TOO_FEW_FIELDS))
        .when(~first.rlike(INTEGER_TEXT) | ts.isNull() | ~ts.between(-_MAX_ABS_MILLIS, _MAX_ABS_MILLIS), F.lit(BAD_TIMESTAMP))
    )


def decoded_fields(msg: Column | str = "msg_value") -> list[Column]:
    """Typed columns of a message: ts_ms, event_time, day, area, city, user_id, ad_id.

    Fields missing from a short message are NULL, so the columns can be
    computed for every row before rejected rows are filtered out.
    """
    msg = F.col(msg) if isinstance(msg, str) else msg
    fields = _fields(msg)

    def field(i: int) -> Column:
        return F.try_element_at(fields, F.lit(i))

    ts = F.when(reject_reason(msg).isNull(), field(1).try_cast("bigint"))
    return [
        ts.alias("ts_ms"),
        F.timestamp_millis(ts).alias("event_time"),
        utc_day_of_millis(ts).alias("day"),
        field(2).alias("area"),
        field(3).alias("city"),
        field(4).alias("user_id"),
        field(5).alias("ad_id"),
    ]


def encode_ad_click(
    ts_ms: Column | str = "ts_ms",
    area: Column | str = "area",
    city: Column | str = "city",
    user_id: Column | str = "user_id",
    ad_id: Column | str = "ad_id",
) -> Column:
    """Inverse of decoding: the five fields joined by ',' with the time in plain decimal."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (ts_ms, area, city, user_id, ad_id)]
    return F.concat_ws(",", cols[0].cast("string"), *cols[1:])


def click_key(day="day", user_id="user_id", ad_id="ad_id") -> Column:
    """Counter key 'day:user_id:ad_id' of the blacklist job."""
    return F.concat_ws(":", F.col(day), F.col(user_id), F.col(ad_id))


def click_label(day="day", area="area", city="city", ad_id="ad_id") -> Column:
    """Display label 'day:area:city:ad_id' of an ad click."""
    return F.concat_ws(":", F.col(day), F.col(area), F.col(city), F.col(ad_id))
