"""Column-level helpers built only from Spark's built-in expressions.

Every helper returns a ``Column`` that stays inside whole-stage code
generation; none of them is a Python UDF.  Date and time helpers work in UTC
whatever the session time zone is.
"""

from tidewater.functions.time import (
    epoch_seconds_to_ts, micros_to_ts, utc_date_from_micros, utc_date_of_seconds,
    utc_date_of_ts, utc_format, window_end_seconds,
)
from tidewater.functions.text import (
    EMAIL_PATTERN, email_domain, mask_keep_last, numeric_text, search_words,
)
from tidewater.functions.money import truncate_cents
from tidewater.functions.parse import utc_timestamp_text
from tidewater.functions.place import great_circle_km
