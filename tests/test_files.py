"""GraphML files on disk: reading them as deliveries and the command-line report."""

import os
import subprocess
import sys

import graphml_brute as brute
import pytest
from test_graphml import DOCS


def write_files(folder, ids):
    os.makedirs(f"{folder}/in/day1")
    for i in ids:
        sub = "day1/" if i % 2 else ""
        with open(f"{folder}/in/{sub}doc{i}.graphml", "w", encoding="utf-8", newline="") as f:
            f.write(DOCS[i])


@pytest.fixture()
def range_bytes(spark):
    """Set the size of the byte ranges that files are read by."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {name: spark.conf.get(name) for name in names}

    def set_to(size):
        for name in names:
            spark.conf.set(name, size)

    yield set_to
    for name, value in before.items():
        spark.conf.set(name, value)


def test_report_starts_in_a_process_of_its_own(scratch):
    write_files(scratch, [1])
    script = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "route_report.py")
    done = subprocess.run([sys.executable, script, "--help"], cwd=scratch, capture_output=True, text=True, check=True)
    assert "GraphML file" in done.stdout
