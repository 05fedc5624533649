"""Column expressions shared by the operators; all are Spark built-ins."""

from airtrail.functions.text import (
    decimal_value,
    field,
    fields_of,
    is_decimal,
    is_header,
    n_fields,
    strip_trailing_cr,
)
from airtrail.functions.time import (
    clock_hour,
    clock_minute,
    days_in_month,
    hour_label,
    hour_ordinal,
    hours_between,
    hourly_time_key,
    noleap_hour_ordinal,
    parse_uint,
    valid_clock_hour,
    valid_clock_minute,
)
from airtrail.functions.geo import great_circle_km, unit_vector_km

__all__ = [
    "decimal_value", "field", "fields_of", "is_decimal", "is_header", "n_fields",
    "strip_trailing_cr", "clock_hour", "clock_minute", "days_in_month", "hour_label",
    "hour_ordinal", "hours_between", "hourly_time_key", "noleap_hour_ordinal", "parse_uint",
    "valid_clock_hour", "valid_clock_minute", "great_circle_km", "unit_vector_km",
]
