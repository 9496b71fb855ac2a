"""Workbook details, repeats by digest, the antimeridian and components, on small made-up inputs."""

from __future__ import annotations

import io
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridfold.operators.graph import connected_components
from gridfold.operators.rows import distinct_rows
from gridfold.plans import charts, summaries
from gridfold.session import work_dir

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(*sheets: str) -> bytes:
    """A made-up workbook with the given sheet data."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        names = range(1, len(sheets) + 1)
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="r"><sheets>' + "".join(
            f'<sheet name="s{i}" sheetId="{i}" r:id="r{i}"/>' for i in names) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in names) + "</Relationships>")
        for i, data in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {MAIN}><sheetData>{data}</sheetData></worksheet>")
    return out.getvalue()


def test_repeats_leave_unused_columns_out_of_the_shuffle(spark, data_dir):
    rows = spark.createDataFrame([(1, None, float("nan")), (1, None, float("nan")), (1, "", 0.0), (1, "", -0.0),
                                  (1, "null", None)], "a int, b string, c double")
    assert distinct_rows(rows).count() == 3
    plan = charts.stacked_status_by_month(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().toString()
    assert "first(status" in plan and "first(notes" not in plan.partition("Optimized Logical Plan")[2]


def test_components_of_chains_and_stars(spark):
    edges = [(i + 1, i) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(3, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b",
                               work_dir(spark, "test_components", fresh=True)).collect()
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 240))} | {3: 3}
    assert len(got) == len(want) and {r.node: r.component for r in got} == want


def test_sample_does_not_depend_on_splits(spark, data_dir):
    def drawn(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        return sorted(map(str, summaries.sample_reports(spark, f"{data_dir}/sf0.01").collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        assert drawn("1m") == drawn("64m") != []
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
