"""End-to-end queries built from the graph operators."""
