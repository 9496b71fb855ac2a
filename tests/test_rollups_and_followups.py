"""Dashboard totals, map layers, follow-ups and sheet updates on small made-up tables, against plain Python."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, product
from types import SimpleNamespace as Row

import pytest

from gridfold.plans import followups, maps, rollups
from gridfold.sources.tables import VISIT_COLUMNS
from tests.small_tables import START, ZONES, distinct, plain, versions


def mean(values: list) -> object:
    values = [v for v in values if v is not None]
    return pytest.approx(sum(values) / len(values)) if values else None


def test_cube_answers_every_choice_of_filters(spark, base):
    groups = defaultdict(list)
    for r in distinct():
        values = r.region, r.category, " ".join((r.status or "").lower().split()) or "unknown", \
            r.submitted_at.date().replace(day=1)
        for kept in product((True, False), repeat=4):
            groups[tuple(v if k else t for v, k, t in zip(values, kept, ("All", "All", "All", None)))].append(r)
    got = {tuple(r[:4]): r for r in rollups.dashboard_cube(spark, base).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        want = len(rows), len({r.report_id for r in rows}), len({r.site[0] for r in rows if r.site})
        assert (*got[key][4:7],) == want and got[key].mean_score == mean([r.known for r in rows]), key


def test_series_has_every_period_of_every_grain(spark, base):
    def period(grain, t):
        day = t.replace(hour=0)
        return {"hour": t.replace(minute=0), "week": day - timedelta(days=day.weekday()), "month": day.replace(day=1)}[grain]
    rows, want = distinct(), {}
    first, last = min(r.submitted_at for r in rows), max(r.submitted_at for r in rows)
    hours = [first + timedelta(hours=h) for h in range(int((last - first).total_seconds() // 3600) + 1)]
    for grain, region in product(("hour", "week", "month"), {r.region for r in rows}):
        want |= {(grain, period(grain, t), region): [] for t in hours}
    for grain, r in product(("hour", "week", "month"), rows):
        want[grain, period(grain, r.submitted_at), r.region].append(r.known)
    got = rollups.resample_visit_series(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        scores = want[r.grain, r.period_start, r.region]
        assert r.n_rows == len(scores) and r.mean_score == mean(scores)


def test_repairs_are_matched_with_the_next_closing_visit(spark, base):
    latest = [Row(**dict(zip(VISIT_COLUMNS, v[-1]))) for v in versions().values()]
    want = set()
    for r in latest:
        site, status = (r.site_code or "").strip().upper(), " ".join((r.status or "").lower().split())
        if site and status == "needs repair":
            later = [(c.submitted_at, c.report_id) for c in latest if (c.site_code or "").strip().upper() == site
                     and (c.status or "").lower().strip() == "closed"
                     and timedelta(0) < c.submitted_at - r.submitted_at <= timedelta(hours=30)]
            at, by = min(later, default=(None, None))
            want.add((r.report_id, site, r.submitted_at, by, at, at and (at - r.submitted_at) / timedelta(hours=1)))
    got = [tuple(r) for r in followups.repair_turnaround(spark, base, hours=30).collect()]
    assert len(got) == len(want) and set(got) == want and len({r[3] is None for r in want}) == 2


def test_a_match_lies_strictly_later_and_in_time(spark):
    t = START
    rows = [("x", t, "a", True), ("x", t, "b", False), ("y", t, "c", True), ("y", t + timedelta(hours=5), "e", False),
            ("y", t + timedelta(hours=5), "d", False), ("z", t, "f", True), ("z", t + timedelta(hours=5, seconds=1), "g", False)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id string, wants boolean").selectExpr("*", "not wants serves")
    got = followups.next_match(df, "k", "t", "wants", "serves", "id", hours=5).collect()
    assert {(r.id, r.next and r.next.id) for r in got} == {("a", None), ("c", "d"), ("f", None)}


def test_corrections_list_what_differs(spark, base):
    want = {}
    for key, rows in versions().items():
        if len(rows) > 1:
            a, b = rows[0], rows[-1]
            changed = [c for c, x, y in zip(VISIT_COLUMNS, a, b) if plain(x) != plain(y) and c != "ingested_at"]
            want[key] = len(rows), a[3], b[3], a[6], b[6], plain(a[8]), plain(b[8]), changed
    got = followups.audit_report_corrections(spark, base).collect()
    assert {r[0]: tuple(map(plain, r[1:])) for r in got} == want and len(got) == len(want)


def test_routes_join_the_points_of_a_day(spark, base):
    points = {"1.5, 179.5": (179.5, 1.5), "(1.5,-179.5)": (-179.5, 1.5), "2, 3": (3.0, 2.0)}
    stops = sorted((" ".join(r[4].replace("É", "É").lower().split()), r[2], r[0], points[r[10]])
                   for r in (v[-1] for v in versions().values()) if r[4] and r[10] in points)
    def km(a, b):
        (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
        h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))
    want = {}
    for key, group in groupby(stops, key=lambda s: (s[0], s[1].date())):
        path = [s[3] for s in group]
        want[key] = len(path), pytest.approx(sum(map(km, path, path[1:]))), path
    got = maps.inspector_day_routes(spark, base).collect()
    assert {(r.inspector, r.day): (r.n_stops, r.km, [tuple(p) for p in r.path]) for r in got} == want
    assert km((179.5, 1.5), (-179.5, 1.5)) < 112 and max(r[0] for r in want.values()) > 2


def test_zone_layer_has_closed_rings_and_classes(spark, base):
    zone = {"S1": 1, "S2": 4, "S3": 2}  # on the shared edge, and in the hole that another zone fills
    scores = defaultdict(list)
    for r in distinct():
        if r.known is not None and r.site and r.site[1].strip().upper() in zone:
            scores[zone[r.site[1].strip().upper()]].append(r.known)
    means = {z: sum(s) / len(s) for z, s in scores.items()}
    low, high = min(means.values()), max(means.values())
    got = {r.zone_id: r for r in maps.zone_score_map_layer(spark, base).collect()}
    assert len(got) == 5
    for zone_id, name, rings in ZONES:
        r, m = got[zone_id], means.get(zone_id)
        want = m if m is None else min(6, int((m - low) / (high - low) * 6) + 1)
        assert (r.n_scores, r.mean_score, r["class"]) == (len(scores[zone_id]), m and pytest.approx(m), want)
        closed = [ring if ring[0] == ring[-1] else [*ring, ring[0]] for ring in rings]
        assert json.loads(r.feature) == {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": closed},
                                         "properties": {"zone_id": zone_id, "zone_name": name, "class": want}}


@pytest.mark.parametrize("values, want", [([5.0, 5.0, None], [1, 1, None]), ([0.0, 1.0, 5.9, 6.0], [1, 2, 6, 6])])
def test_equal_interval_classes(spark, values, want):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    known = [v for v in values if v is not None]
    low, high = (maps.F.lit(f(known)) for f in (min, max))
    assert [r[0] for r in df.select(maps.equal_interval_class(df.v, low, high, 6)).collect()] == want


def test_zone_jobs_accept_a_polygon_without_rings(spark, base):
    assert {r.zone_id: r.n_rings for r in maps.zones_from_geojson(spark, base).collect()} == {1: 2, 2: 1, 3: 0, 4: 1, 5: 1}
    assert {tuple(r) for r in maps.assign_sites_to_zones(spark, base).collect()} == {
        (1, 1), (2, 4), (3, 2), (9, None), (4, None), (5, None)}
    assert maps.zone_choropleth_classes(spark, base).count() == 5 and maps.zone_monthly_visits(spark, base).count() > 0
