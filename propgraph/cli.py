"""Command line for the report job: ``spark-submit route_report.py <input> <output base>``.

Reads every GraphML file under ``<input>``, validates each one, answers the
route and elevation questions per file, prints a preview of both and saves
their lines under ``<output base>/<stamp>-b1`` and ``-b2``. The master and
resources come from the launcher.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from propgraph.plans.ingest import report_job
from propgraph.sources.files import scan_graphml_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="GraphML file, folder or glob")
    parser.add_argument("output", help="base folder for the stamped result folders")
    parser.add_argument("--pattern", default="*.graphml", help="file name pattern")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("propgraph-report").getOrCreate()
    report_job(scan_graphml_files(spark, args.input, args.pattern), args.output)


if __name__ == "__main__":
    main()
