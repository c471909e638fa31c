"""Relational operators of the price jobs: weekly means, the key-matched upsert and its checks,
and size-checked broadcasts."""

from quotemill.operators.aggregate import group_means, since_cutoff, weekly_price_means
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.upsert import (
    RepeatedMatchingKeys,
    change_counts,
    check_no_repeated_matching_keys,
    repeated_keys,
    repeated_matching_keys,
    upsert,
)

__all__ = [
    "RepeatedMatchingKeys",
    "broadcast_if_small",
    "change_counts",
    "check_no_repeated_matching_keys",
    "group_means",
    "repeated_keys",
    "repeated_matching_keys",
    "since_cutoff",
    "upsert",
    "weekly_price_means",
]
