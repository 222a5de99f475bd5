"""Column expressions used by the operators; all run inside the JVM."""

from cityscope.functions.scalars import (
    REGION_CODES,
    epoch_to_timestamp,
    epoch_seconds,
    first_condition,
    haversine_m,
    parse_int_text,
    period_start,
    region_code,
    snap_to_grid,
    stored_tag,
    tags_to_json,
    utc_date,
    utc_hour,
    utc_month,
    utc_year,
    weighted_score,
)
