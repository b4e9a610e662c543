"""Start the route report: ``spark-submit route_report.py <input> <output base>``."""

from propgraph.cli import main

if __name__ == "__main__":
    main()
