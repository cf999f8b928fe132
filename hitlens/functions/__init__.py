"""Column expressions shared by the operators."""

from hitlens.functions.flags import (
    bot_number, declared_exactly_one, declared_nonzero, declared_positive,
    whole_number_int,
)
from hitlens.functions.text import SUSPICIOUS_AGENT_WORDS, mentions_any
from hitlens.functions.timeparts import (
    floor_time, utc_date, utc_hour, utc_minute_of_hour,
)

__all__ = [
    "bot_number", "declared_exactly_one", "declared_nonzero",
    "declared_positive", "whole_number_int", "SUSPICIOUS_AGENT_WORDS",
    "mentions_any", "floor_time", "utc_date", "utc_hour", "utc_minute_of_hour",
]
