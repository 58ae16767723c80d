"""Column functions: text splitting, UTC time keys and timeline JSON."""

from hashline.functions.text import hashtag_of, split_words
from hashline.functions.timefmt import (
    day_to_date,
    hour_index,
    hour_index_of_string,
    is_valid_hour,
    utc_day,
    utc_hour,
    week_start_day,
)
from hashline.functions.timeline_json import timeline_json

__all__ = [
    "day_to_date",
    "hashtag_of",
    "hour_index",
    "hour_index_of_string",
    "is_valid_hour",
    "split_words",
    "timeline_json",
    "utc_day",
    "utc_hour",
    "week_start_day",
]
