"""Every staged-graph query against the same result written in SQL and run on DuckDB, on clean and on odd tables."""

import pytest

from conftest import data_dir
from helpers import bag, duck
from propgraph import jobs
from propgraph.plans import elevations
from propgraph.sinks import staging, text


WRITING = {
    "result_text_lines": text.RESULT_TEXT_LINES_SQL,
    "stage_graph_partitions": staging.STAGE_GRAPH_PARTITIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_queries_match_their_sql(spark, folder, name, scratch):
    base = data_dir(folder)
    got = bag(getattr(jobs, name)(spark, base, scratch).collect())
    assert got == duck(base, WRITING[name])


def test_elevations_are_sorted_numerically_and_ordered(spark):
    df = elevations.elevations_by_country(jobs._staged(spark, data_dir("sf0.001")))
    rows = df.collect()
    keys = [(r["Continent"] or "", r["Country"] or "") for r in rows]
    assert keys == sorted(keys)
    for r in rows:
        values = [int(x) for x in r["Airport elevations"]]
        assert values == sorted(values)


def test_preview_cuts_long_cells(spark):
    rows = jobs.result_preview(spark, data_dir("sf0.01")).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        for c in ("Continent", "Country", "elevations"):
            assert r[c] is None or len(r[c]) <= 20
