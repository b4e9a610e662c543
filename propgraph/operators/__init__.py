"""Graph operators: subgraphs, pattern matching and per-kind projections."""

from propgraph.operators.graph import PropertyGraph
from propgraph.operators.pattern_counts import count_matches

__all__ = [
    "PropertyGraph",
    "count_matches",
]
