"""Column expressions built from Spark's own functions (JVM side, codegen'd)."""

from pluvio.functions.flags import split_flags, trim_unicode
from pluvio.functions.isotime import iso8601_to_epoch_ms, with_epoch_ms
from pluvio.functions.jsonvalues import is_json_object_text, json_integer, json_objects, json_type
from pluvio.functions.times import epoch_ms_to_timestamp, utc_day, utc_month

__all__ = [
    "split_flags",
    "trim_unicode",
    "iso8601_to_epoch_ms",
    "with_epoch_ms",
    "is_json_object_text",
    "json_integer",
    "json_objects",
    "json_type",
    "epoch_ms_to_timestamp",
    "utc_day",
    "utc_month",
]
