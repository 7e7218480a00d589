"""DataFrame -> DataFrame operators. Batch operators use only built-in Spark expressions."""

from linetally.operators.cutoff import first_match, first_match_per_group
from linetally.operators.dedupe import distinct_by, with_copies
from linetally.operators.ranking import top_k, top_k_per_group
from linetally.operators.running import dense_sequence, materialize, order_ranges, running_max, running_total, running_word_count
from linetally.operators.sketches import (
    distinct_estimate,
    distinct_sketches,
    frequent_keys,
    merged_estimate,
    rank_quantiles,
)
from linetally.operators.tokens import explode_tokens

__all__ = [
    "dense_sequence",
    "distinct_by",
    "distinct_estimate",
    "distinct_sketches",
    "explode_tokens",
    "first_match",
    "first_match_per_group",
    "frequent_keys",
    "materialize",
    "merged_estimate",
    "order_ranges",
    "rank_quantiles",
    "running_max",
    "running_total",
    "running_word_count",
    "top_k",
    "top_k_per_group",
    "with_copies",
]
