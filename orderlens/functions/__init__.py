"""Column expressions shared by the reports: flags, buckets, rounding, state names."""

from orderlens.functions.flags import (
    DEFAULT_DELAY_EDGES,
    EXCLUDED_STATUSES,
    KNOWN_STATUSES,
    bad_flag,
    delay_bucket,
    delay_bucket_labels,
    delay_sort_key,
    is_bad,
    is_business,
    is_good,
    late_flag,
    on_time_flag,
    stage_flag,
)
from orderlens.functions.numeric import count_pct, decimals_to_double, money, ratio, round_half_up
from orderlens.functions.states import COUNTRY, STATE_NAMES, country, state_name

__all__ = [
    "COUNTRY",
    "DEFAULT_DELAY_EDGES",
    "EXCLUDED_STATUSES",
    "KNOWN_STATUSES",
    "STATE_NAMES",
    "bad_flag",
    "count_pct",
    "country",
    "decimals_to_double",
    "delay_bucket",
    "delay_bucket_labels",
    "delay_sort_key",
    "is_bad",
    "is_business",
    "is_good",
    "late_flag",
    "money",
    "on_time_flag",
    "ratio",
    "round_half_up",
    "stage_flag",
    "state_name",
]
