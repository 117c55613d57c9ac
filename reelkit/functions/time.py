"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MAX_EPOCH_SECONDS = 9_223_372_036_854


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_created_text(text: Column) -> Column:
    """Parse creation-time text as sent by the feed API into an instant.

    Accepted: ``YYYY-MM-DDThh:mm:ssZ`` and ``YYYY-MM-DD hh:mm:ss`` (both UTC), and
    a text of decimal digits only (seconds since 1970-01-01T00:00:00Z). Anything
    else gives null.
    """
    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
    plain = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
    digits = r"^[0-9]+\z"
    seconds = F.regexp_replace(text, "^0+(?=[0-9])", "")
    # The wall-clock forms are read as UTC by appending an explicit offset.
    as_utc = F.concat(F.regexp_replace(text, r"[TZ]", " ").substr(1, 19), F.lit("+00:00"))
    wall = F.try_to_timestamp(as_utc, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return (
        F.when(text.rlike(iso) | text.rlike(plain), wall)
        # Digit strings count as epoch seconds while the instant fits Spark's
        # microsecond timestamps (up to 9,223,372,036,854 seconds).
        .when(text.rlike(digits) & (F.length(seconds) <= 13)
              & (seconds.try_cast("decimal(20,0)") <= F.lit(MAX_EPOCH_SECONDS)),
              F.timestamp_seconds(seconds.try_cast("bigint")))
    )
