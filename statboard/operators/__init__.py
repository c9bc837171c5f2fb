"""Schema-agnostic table operators: every one is a lazy DataFrame transform.

They take column names as parameters, use the caller's session, leave its
settings alone and never collect data to the driver.
"""

from statboard.operators.components import connected_components
from statboard.operators.joins import (
    broadcast_if_bounded,
    filter_by_keys,
    has_at_most,
    hot_keys,
    left_join_hot_keys_apart,
    left_join_spreading_nulls,
    lookup,
    salted_left_join,
    split_by_keys,
)
from statboard.operators.ranking import ranking_order, sort_ranked, top_k, top_k_per_group
from statboard.operators.tables import (
    count_by_key,
    distinct_rows,
    first_by_key,
    one_per_key,
    set_by_key,
    sum_by_key,
    summarize,
)

__all__ = [
    "broadcast_if_bounded",
    "connected_components",
    "count_by_key",
    "distinct_rows",
    "filter_by_keys",
    "first_by_key",
    "has_at_most",
    "hot_keys",
    "left_join_hot_keys_apart",
    "left_join_spreading_nulls",
    "lookup",
    "one_per_key",
    "ranking_order",
    "salted_left_join",
    "set_by_key",
    "sort_ranked",
    "split_by_keys",
    "sum_by_key",
    "summarize",
    "top_k",
    "top_k_per_group",
]
