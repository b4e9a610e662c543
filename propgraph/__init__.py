"""A PySpark library for property graphs of air routes.

It loads GraphML documents into typed vertex and edge DataFrames on the
executors, filters subgraphs, matches fixed-length patterns as ordinary
joins, exposes graphs to Spark SQL, answers the route and elevation
questions, and saves results as text lines.
"""

from propgraph.operators.graph import PropertyGraph

__all__ = ["PropertyGraph"]
