"""Relational building blocks: filters, joins to mappings, grouped sums."""

from tillrecon.operators.aggregates import any_variance, dedupe_keep_first, number_within, sum_by
from tillrecon.operators.joins import align_feeds, key_match, map_keys_preserved, map_to_store
from tillrecon.operators.relational import (
    exclude_values,
    filter_all_equal,
    filter_business_date,
    filter_in,
    filter_nonzero,
    filter_time_range,
    time_range,
)

__all__ = [
    "align_feeds", "any_variance", "dedupe_keep_first", "exclude_values", "filter_all_equal",
    "filter_business_date", "filter_in", "filter_nonzero", "filter_time_range", "key_match",
    "map_keys_preserved", "map_to_store", "number_within", "sum_by", "time_range",
]
