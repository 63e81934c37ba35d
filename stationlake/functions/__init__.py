"""Column -> Column expressions; all run inside the JVM (no Python per row)."""

from stationlake.functions.cells import (
    ADDRESS,
    MEASUREMENT,
    QUANTITY,
    cell_field,
    cell_state,
    cell_value,
    decode_cell,
    is_object_cell,
    repair_literal,
)
from stationlake.functions.times import (
    DAY_LABEL,
    REQUEST_BOUND,
    STAMP,
    day_start_of_label,
    parse_iso_utc,
    parse_stamp,
    previous_day_bounds,
    utc_day,
)
from stationlake.functions.urls import (
    API_HOST,
    last_segment,
    request_url,
    url_id,
    url_suffix,
)

__all__ = [
    "ADDRESS", "MEASUREMENT", "QUANTITY", "cell_field", "cell_state", "cell_value", "decode_cell",
    "is_object_cell", "repair_literal", "DAY_LABEL", "REQUEST_BOUND", "STAMP", "day_start_of_label",
    "parse_iso_utc", "parse_stamp", "previous_day_bounds", "utc_day", "API_HOST", "last_segment",
    "request_url", "url_id", "url_suffix",
]
