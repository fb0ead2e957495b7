"""Reusable DataFrame operators: filters, aggregates, top-k, joins, graphs, sketches."""

from songlytics.operators.aggregates import (above_threshold, count_by, count_distinct,
                                             drop_empty, drop_words, mean_by)
from songlytics.operators.graph import connected_components
from songlytics.operators.ranking import top_k, top_k_distinct, top_k_per_group, top_k_with_ties
from songlytics.operators.sketches import approx_distinct, approx_heavy_hitters, approx_quantiles

__all__ = [
    "above_threshold", "approx_distinct", "approx_heavy_hitters", "approx_quantiles",
    "connected_components", "count_by", "count_distinct",
    "drop_empty", "drop_words", "mean_by", "top_k",
    "top_k_distinct", "top_k_per_group", "top_k_with_ties",
]
