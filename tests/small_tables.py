"""Small made-up dashboard tables with the usual faults, and plain views of them to compare jobs with."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from types import SimpleNamespace as Row

import pytest

from gridfold.sources.tables import VISIT_COLUMNS, VISIT_SCHEMA

START = datetime(2025, 12, 30, 22)
SITES = "site_id long, site_code string, site_name string, category string, region_code string, lat double, " \
        "lon double, opened_on string, active string, updated_at timestamp_ntz"
CHANGES = "change_seq long, op string, changed_at timestamp_ntz, site_id long, site_code string, site_name string, " \
          "category string, region_code string, lat double, lon double, opened_on string, active string"
SQUARE = [[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]]
HOLE = [[4.0, 4.0], [6.0, 4.0], [6.0, 6.0], [4.0, 6.0], [4.0, 4.0]]
EAST = [[x + 10, y] for x, y in SQUARE]
ZONES = [(1, "a", [SQUARE, HOLE]), (2, "b", [EAST[:-1]]), (3, "c", []), (4, None, [HOLE]), (5, "e", [SQUARE])]


def made_reports() -> list[tuple]:
    """Repeats, corrections, unknown sites, missing texts and NaN scores; most rows are for one site."""
    rng, rows = random.Random(9), []
    for i in range(700):
        at = START + timedelta(hours=rng.randint(0, 1500)) if i % 50 else START + timedelta(hours=1500)
        rows.append((f"r{i % 560}", rng.choice(["s1", " S1", "s1 ", "s1", "S2", "s3", "s4", "S5", "zz", "", None]), at,
                     at + timedelta(minutes=rng.randint(0, 3)), rng.choice([" Ana  Li", "ana li", "É", "É", "", None]),
                     None, rng.choice(["open", " Closed", "needs  Repair", "closed", None, ""]), "low",
                     rng.choice([None, math.nan, 0.5, 7.25, 60.0]), None,
                     rng.choice(["1.5, 179.5", "(1.5,-179.5)", "2, 3", "91, 0", "n/a", None]),
                     rng.choice(["b; A ,,b", ";", None]), rng.choice(['{"ph": 7.5, "flow_lpm": "3"}', "{bad", None]),
                     rng.choice([None, "note"]), "form", i % 3))
    return rows + rows[:60]


SITE_ROWS = [(1, "S1", "One", "Well", "r01 ", 5.0, 1.0), (2, " s2", "", " WELL", "R02", 5.0, 5.0),
             (3, "s3", "Three", None, None, 5.0, 10.0), (9, "S1", "late", "depot", "R09", 50.0, 50.0),
             (4, "s4", None, "kiosk", "", None, 3.0), (5, "S5", "Five", "kiosk", "R02", 95.0, 3.0)]


@pytest.fixture(scope="session")
def base(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    geometry = [(i, n, "R", json.dumps({"type": "Polygon", "coordinates": rings})) for i, n, rings in ZONES]
    changes = [(1, "upsert", START, 2, "s2", "", "well", "R02", 5.0, math.nan, None, None),
               (3, " UPSERT", START, 1, "S1", "One!", None, "r01 ", 5.0, 1.5, None, None),
               (2, "delete", START, 1, *[None] * 8), (4, "Delete ", START, 3, *[None] * 8),
               (5, "archive", START, 4, *[None] * 8), (6, "delete", START, 77, *[None] * 8),
               (7, "upsert", START, 70_000, "N2", "new", "", None, None, 2.0, None, None),
               (8, "upsert", START, 20, "N1", None, None, None, 0.0, None, None, None)]
    for name, rows, schema in (("visit_reports", made_reports(), VISIT_SCHEMA),
                               ("site_registry", [(*r, None, "yes", START) for r in SITE_ROWS], SITES),
                               ("zones", geometry, "zone_id long, zone_name string, region_code string, geometry string"),
                               ("registry_changes", changes, CHANGES)):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plain(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def distinct() -> list[Row]:
    """Distinct reports with their first registered site."""
    sites = {}
    for site in sorted(SITE_ROWS):
        sites.setdefault(site[1].strip().upper(), site)
    out = {tuple(map(plain, r)): r for r in made_reports()}.values()
    rows = [Row(**dict(zip(VISIT_COLUMNS, r))) for r in out]
    for r in rows:
        r.site = sites.get((r.site_code or "").strip().upper())
        r.region = (r.site and (r.site[4] or "").strip().upper()) or "unknown"
        r.category = (r.site and " ".join((r.site[3] or "").lower().split())) or "unknown"
        r.known = r.score if r.score is not None and not math.isnan(r.score) else None
    return rows


def versions() -> dict[str, list[tuple]]:
    """Distinct versions of each report in order, nulls first and NaN last."""
    def place(r):
        return [(v is not None, plain(v) == "NaN", 0 if plain(v) == "NaN" or v is None else v) for v in r]
    found = defaultdict(dict)
    for r in made_reports():
        found[r[0]][tuple(map(plain, r))] = r
    return {k: sorted(v.values(), key=lambda r: place((r[3], *r[1:3], *r[4:]))) for k, v in found.items()}
