"""Reports taken in from all channels, and sites that are probably one place."""

from __future__ import annotations

import math
import os

from gridfold.plans import exports, maps
from gridfold.sources.tables import VISIT_COLUMNS, table
from tests.small_tables import SITE_ROWS, SITES, START, made_reports, versions


def test_ingest_keeps_good_reports_and_lists_the_others(spark, base, tmp_path):
    site_of = {}
    for s in sorted(SITE_ROWS):
        site_of.setdefault(s[1].strip().upper(), s[0])
    known = lambda r: (r[1] or "").strip().upper() in site_of
    rows = exports.ingest_visit_reports(spark, base, str(tmp_path)).collect()
    want = {}
    for key, found in versions().items():
        good = [r for r in found if known(r)]
        if good:
            r = dict(zip(VISIT_COLUMNS, good[-1]))
            score = r["score"] if r["score"] is not None and 0 <= r["score"] <= 100 else None
            want[key] = site_of[r["site_code"].strip().upper()], r["submitted_at"], r["ingested_at"], score
    assert {r.report_id: (r.site_id, r.submitted_at, r.ingested_at, r.score) for r in rows} == want and len(rows) == len(want)
    bad = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted((r.report_id, r.reason) for r in bad) == sorted(
        (r[0], "missing site_code" if r[1] is None else "unknown site_code") for r in made_reports() if not known(r))


def test_ingest_orders_versions_without_long_texts(spark, base, tmp_path, monkeypatch):
    """Notes and the like are not in the result, so they do not take part in the sort of versions."""
    seen, latest = [], exports.latest_per_key
    monkeypatch.setattr(exports, "latest_per_key", lambda df, *a: seen.extend(df.columns) or latest(df, *a))
    exports.ingest_visit_reports(spark, base, str(tmp_path))
    assert "amount" in seen and not {"location", "tags", "props", "notes"} & set(seen)


def test_sites_in_one_place_are_grouped(spark, tmp_path):
    """A chain of sites 40 m apart across the antimeridian, many at one point, and some apart."""
    step = 0.04 / 111.195
    spots = [(0.0, 180 - 1.5 * step), (0.0, 180 - 0.5 * step), (0.0, -180 + 0.5 * step), (0.0, 180.0), (10.0, 10.0),
             (10.0 + 2 * step, 10.0), (None, 3.0), (95.0, 3.0), (math.nan, 3.0)] + [(20.0, 20.0)] * 40 + [(20.0 + step, 20.0)] * 2
    rows = [(100 - i, f"s{i}", None, None, None, lat, lon, None, None, START) for i, (lat, lon) in enumerate(spots)]
    spark.createDataFrame(rows, SITES).write.parquet(f"{tmp_path}/site_registry.parquet")
    got = {r.site_id: (r.group_id, r.group_size) for r in maps.duplicate_site_groups(
        spark, str(tmp_path), checkpoint=f"{tmp_path}/links").collect()}
    assert got == {100 - i: (97, 4) for i in range(4)} | {100 - i: (50, 42) for i in range(9, 51)}
