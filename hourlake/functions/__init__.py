"""Column functions: casts, JSON parsing and time handling of the export."""

from hourlake.functions.casts import to_bigint, to_double, to_int
from hourlake.functions.jsontext import (
    LIST_TYPE,
    MULTIMAP_TYPE,
    lost_in_parsing,
    parse_json_list,
    parse_json_multimap,
)
from hourlake.functions.timefmt import epoch_micros, format_event_time, seconds_between, slice_start

__all__ = [
    "LIST_TYPE",
    "MULTIMAP_TYPE",
    "epoch_micros",
    "format_event_time",
    "lost_in_parsing",
    "parse_json_list",
    "parse_json_multimap",
    "seconds_between",
    "slice_start",
    "to_bigint",
    "to_double",
    "to_int",
]
