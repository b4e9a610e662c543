"""Column expressions shared by the queries: route strings, saved lines, preview cells."""

from propgraph.functions.text import (
    elevations_text,
    preview_cell,
    route_string,
    row_line,
    run_stamp,
)

__all__ = ["elevations_text", "preview_cell", "route_string", "row_line", "run_stamp"]
