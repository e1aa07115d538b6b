"""Column-expression helpers shared by the operators."""

from lineqa.functions.columns import (
    CORE_SENSORS, SENSOR_COLUMNS, TARGETS, MODE_TARGETS, MODE_KEYS, READING_TIME_FORMATS,
)
from lineqa.functions.expr import (
    parse_reading_time, is_finite, finite_or_null, nan_to_null, hash_key, minutes_between,
    json_number, sha_prefix,
)
