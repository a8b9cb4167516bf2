"""Reading the dirty text columns of the order and courier feeds.

The feeds spell "missing" several ways ('', 'null', 'NULL', 'null ',
'pending', 'unknown'), append units to numbers ('20km', '13.4 km',
'25mins', '15 minute') and pack id lists into text.  These expressions turn
such values into typed ones; a value that cannot be read becomes null and
never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Forms a value must have to be read as a number or a time.
INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DOUBLE_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Unit suffixes the courier app appends to distances and durations.
DISTANCE_SUFFIX = r"(?i)km$"
DISTANCE_UNIT = r"(?i)km"
DURATION_SUFFIX = r"(?i)(minutes|mins|minute)$"

# Placeholder spellings of an empty modifier list, compared after removing
# trailing spaces and ignoring case.
EMPTY_LIST_SPELLINGS = ("", "null")

# Cancellation texts that mean the order was not cancelled, compared after
# trimming spaces and ignoring case.
NOT_CANCELLED_SPELLINGS = ("", "null", "no cancellation made")
NO_CANCELLATION_TEXT = "No Cancellation Made"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: Column | str) -> Column:
    """Lower-cased text without trailing spaces, for case-blind matching."""
    return F.lower(F.rtrim(_col(c)))


def list_or_null(c: Column | str) -> Column:
    """A modifier list, or null where the text is a placeholder for 'none'."""
    c = _col(c)
    return F.when(~folded(c).isin(*EMPTY_LIST_SPELLINGS), c)


def read_int(c: Column | str) -> Column:
    """Text of an optionally signed whole number as INT; anything else null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast("int"))


def read_double(c: Column | str) -> Column:
    """Text of a plain decimal number as DOUBLE; anything else null."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), F.trim(c).try_cast("double"))


def read_timestamp(c: Column | str) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' naming a real time as TIMESTAMP_NTZ."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def distance_text(c: Column | str) -> Column:
    """Distance text with its 'km' unit removed (only when it ends in one)."""
    c = _col(c)
    return F.trim(F.when(c.rlike(DISTANCE_SUFFIX),
                         F.regexp_replace(c, DISTANCE_UNIT, "")).otherwise(c))


def duration_text(c: Column | str) -> Column:
    """Duration text with a trailing 'minutes', 'mins' or 'minute' removed."""
    return F.trim(F.regexp_replace(_col(c), DURATION_SUFFIX, ""))


def distance_km(c: Column | str) -> Column:
    """Kilometres as DOUBLE from text such as '20', '13.4 km' or '5.5KM'."""
    return read_double(distance_text(c))


def duration_minutes(c: Column | str) -> Column:
    """Minutes as INT from text such as '40', '32 minutes' or '25mins'."""
    return read_int(duration_text(c))


# The text measures of runner_orders: their type, and the unit that may end them.
MEASURES = {"pickup_time": ("timestamp_ntz", ""), "distance": ("double", "km"), "duration": ("int", "minutes|mins|minute")}


def is_given(c: Column | str) -> Column:
    """True where a value is there: neither null nor 'null' in any case."""
    return _col(c).isNotNull() & (F.lower(_col(c)) != "null")


def read_fully(column: str) -> Column:
    """A measure of runner_orders less one unit at its end, or null if the rest can't be read as a whole."""
    kind, unit = MEASURES[column]
    value = F.regexp_replace(column, rf"(?i)(?:{unit})\z", "") if unit else F.col(column)
    return {"timestamp_ntz": read_timestamp, "double": read_double, "int": read_int}[kind](value)


def cancellation_as_recoded(c: Column | str) -> Column:
    """The legacy recoding of the cancellation column.

    'null' becomes 'No Cancellation Made' and that phrase becomes null;
    everything else ('' and reasons) is kept.  Because the two swaps are
    applied to the raw text, orders marked '' or 'null' end up looking
    cancelled to any query that tests ``cancellation IS NULL``.
    """
    c = _col(c)
    return (F.when(folded(c) == "null", F.lit(NO_CANCELLATION_TEXT))
            .when(folded(c) == NO_CANCELLATION_TEXT.lower(), F.lit(None))
            .otherwise(c))


def cancellation_or_null(c: Column | str) -> Column:
    """Cancellation reason, or null when the order was not cancelled."""
    c = _col(c)
    return F.when(~F.lower(F.trim(c)).isin(*NOT_CANCELLED_SPELLINGS), c)


def is_delivered(raw_cancellation: Column | str) -> Column:
    """True when the raw cancellation text says the order went out."""
    c = _col(raw_cancellation)
    return c.isNull() | F.lower(F.trim(c)).isin(*NOT_CANCELLED_SPELLINGS)


def is_uncancelled_as_recoded(raw_cancellation: Column | str) -> Column:
    """True when the recoded cancellation is null: raw null or the phrase."""
    c = _col(raw_cancellation)
    return c.isNull() | (folded(c) == NO_CANCELLATION_TEXT.lower())


def typed_deliveries(ro: DataFrame, cancellation: Column) -> DataFrame:
    """runner_orders with typed measures and the given cancellation column.

    Units are taken off in a step of their own: in one step, each value's would be taken
    off once to see whether the rest is a number and once more to read it.
    """
    bare = ro.select("order_id", "runner_id", "pickup_time", distance_text("distance").alias("distance"),
                     duration_text("duration").alias("duration"), cancellation.alias("cancellation"))
    return bare.select(
        "order_id",
        "runner_id",
        read_timestamp("pickup_time").alias("pickup_time"),
        read_double("distance").alias("distance"),
        read_int("duration").alias("duration"),
        "cancellation",
    )
