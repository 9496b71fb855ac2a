"""Histories, the sheets' audit trail, hot spots and note search on made-up tables, against plain Python."""

from __future__ import annotations

import math
import random
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from gridfold.plans import histories, search
from gridfold.sources.tables import VISIT_COLUMNS, VISIT_SCHEMA
from tests.small_tables import CHANGES, SITE_ROWS, SITES, START, distinct, made_reports, plain, versions

CELLS = "book_id string, tab string, row_no int, col_no int, kind string, value string"


def save(spark, folder, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_versions_tell_the_entry_at_every_moment(spark, tmp_path):
    rng = random.Random(4)
    entries = [("a", None, "well", "R1", 1.0, math.nan, None, "yes"), ("a", "", "well", "R1", 1.0, math.nan, None, "yes"),
               (*[None] * 8,)]
    sites = [(i, *rng.choice(entries), START) for i in range(6)]
    changes = [(n, rng.choice(["upsert", " UPSERT", "Delete ", "archive"]), START + timedelta(hours=rng.randint(0, 40)),
                rng.choice([1, 1, 1, 2, 3, 7, 8]), *rng.choice(entries)) for n in range(160)]
    base = save(spark, tmp_path, site_registry=(sites, SITES), registry_changes=(changes, CHANGES))
    got = histories.registry_version_history(spark, base).collect()
    periods = defaultdict(list)
    for r in got:
        periods[r.site_id].append((r.valid_from or datetime.min, r.valid_to or datetime.max, tuple(map(plain, r[3:]))))
    counted = sorted((c for c in changes if c[1] != "archive"), key=lambda c: (c[2], c[0]))
    for site in range(10):
        state = {s[0]: tuple(map(plain, s[1:9])) for s in sites}.get(site)
        for hour in range(-1, 42):
            at = START + timedelta(hours=hour)
            for c in counted:
                if c[3] == site and c[2] == at:
                    state = None if "delete" in c[1].lower() else tuple(map(plain, c[4:]))
            assert [p[2] for p in periods[site] if p[0] <= at < p[1]] == ([state] if state else []), (site, at)
        found = sorted(periods[site])
        assert all(a[1] < b[0] or a[1] == b[0] and a[2] != b[2] for a, b in zip(found, found[1:]))
    assert len(got) > 20


def test_time_in_status_adds_up(spark, base):
    latest = [dict(zip(VISIT_COLUMNS, v[-1])) for v in versions().values()]
    site_of = {}
    for s in sorted(SITE_ROWS):
        site_of.setdefault(s[1].strip().upper(), s)
    visits, end = defaultdict(dict), max(r[2] for r in made_reports())
    for r in sorted(latest, key=lambda r: r["report_id"]):
        site = site_of.get((r["site_code"] or "").strip().upper())
        if site:
            visits[site][r["submitted_at"]] = " ".join((r["status"] or "").lower().split()) or "unknown"
    hours, sites = Counter(), defaultdict(set)
    for site, states in visits.items():
        times = [*sorted(states), end]
        for at, until in zip(times, times[1:]):
            while at < until:
                month = at.date().replace(day=1)
                turn = datetime.combine((month + timedelta(days=32)).replace(day=1), datetime.min.time())
                key = (site[4] or "").strip().upper() or "unknown", month, states[max(t for t in states if t <= at)]
                hours[key] += (min(until, turn) - at) / timedelta(hours=1)
                sites[key].add(site[0])
                at = min(until, turn)
    got = {tuple(r[:3]): tuple(r[3:]) for r in histories.status_time_by_month(spark, base).collect()}
    assert got == {k: (pytest.approx(h), len(sites[k])) for k, h in hours.items()}
    assert sum(h for h, _ in got.values()) == pytest.approx(sum((end - min(v)) / timedelta(hours=1) for v in visits.values()))


def test_audit_trail_replays_the_edits(spark, tmp_path):
    """Tab a has two 'report id' columns, b its header in row 2, c none."""
    rng = random.Random(8)
    heads = {"a": (1, ["Score", " Report ID", "report id", ""]), "b": (2, ["REPORT ID", "Status", "Notes"]), "c": (9, [])}
    cells = [("k", t, row, c, "text", v) for t, (row, names) in heads.items() for c, v in enumerate(names, 1)]
    cells += [("k", t, r, c, "text", f"{t}{r}{c}") for t in "abc" for r in range(3, 6) for c in range(1, 5) if rng.random() < .7]
    edits = [(n, START - timedelta(hours=n), "me", "k", rng.choice("aab"), rng.randint(1, 7), rng.randint(1, 5),
              *rng.choice([("text", "x"), ("text", "y"), ("number", "1"), ("text", "1"), (None, None)])) for n in range(300)]
    edits += [(300, START, "me", "k", "c", 4, 1, "text", "z"), (301, START, "me", "k", "c", 4, 1, "text", "z")]
    base = save(spark, tmp_path, sheet_cells=(cells, CELLS), cell_edits=(
        edits + edits[::7], f"edit_seq long, edited_at timestamp_ntz, editor string, {CELLS}"))
    state, want = {tuple(c[:4]): c[4:] for c in cells}, {}
    for n, at, who, *address, kind, value in edits:
        book, tab, row, col = address
        old, new = state.get(tuple(address)), None if value is None else (kind, value)
        top, names = heads[tab]
        names = [v.strip().lower() for v in names] if row > top else []
        if old != new:
            report = state.get((book, tab, row, names.index("report id") + 1)) if names else None
            field = names[col - 1] or None if col <= len(names) else None
            want[n] = at, who, *address, report and report[1], field, old and old[1], value
        state[tuple(address)] = new
    got = histories.sheet_audit_trail(spark, base).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want) > 100
    assert {r.report_id is None for r in got} == {True, False}


def gi_star(tiles: dict, edge: int) -> dict:
    values, n = list(tiles.values()), len(tiles)
    mean, spread = statistics.fmean(values), statistics.pstdev(values)
    found = {}
    for x, y in tiles:
        near = [tiles[p] for p in {((x + i) % edge, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} if p in tiles]
        k = len(near)
        below = spread * math.sqrt(k * (n - k) / (n - 1)) if n > 1 else 0
        found[x, y] = pytest.approx((sum(near) - k * mean) / below) if below else None
    return found


def test_notes_are_ranked_by_relevance(spark, tmp_path):
    """Versions that arrive at one time with different notes, and texts that composition changes."""
    rng = random.Random(6)
    words = ["leak", "LEAK", "leaks", "valve,", "(valve)", "flooded\n", "léak", "fuite", "≠", "漏水", "leaḱ", "3leak"]
    rows = []
    for i in range(400):
        note = rng.choice([None, "", "?!", " ".join(rng.choices(words, k=rng.randint(1, 30)))])
        rows.append((f"r{i % 300}", None, START, START + timedelta(hours=rng.randint(0, 1)), *[None] * 9, note, "form", 1))
    rows += [(f"s{i}", None, START, START, *[None] * 9, "leak", "form", 1) for i in range(50)]
    base = save(spark, tmp_path, visit_reports=(rows + rows[:50], VISIT_SCHEMA))
    latest = {}
    for r in sorted(rows, key=lambda r: (r[3], r[13] is not None, (r[13] or "").encode())):
        latest[r[0]] = unicodedata.normalize("NFC", r[13] or "").lower()

    def split(text: str) -> list[str]:
        return "".join(c if unicodedata.category(c)[0] in "LM" or c.isdigit() else " " for c in text).split()
    notes = {k: w for k, t in latest.items() if (w := split(t))}
    mean, want = statistics.fmean(map(len, notes.values())), {}
    for term in ("leak", "valve", "flooded"):
        d = sum(term in w for w in notes.values())
        for k, w in notes.items():
            if f := w.count(term):
                want[k] = want.get(k, 0) + math.log(1 + (len(notes) - d + .5) / (d + .5)) * 2.2 * f / (
                    f + 1.2 * (.25 + .75 * len(w) / mean))
    got = search.search_visit_notes(spark, base, ["Leak", "valve", "flooded"], f"{tmp_path}/out").collect()
    assert {r.report_id: r.relevance for r in got} == {k: pytest.approx(v) for k, v in want.items()}
    got.sort(key=lambda r: r.place)
    assert [r.place for r in got] == list(range(1, len(want) + 1))
    assert got == sorted(got, key=lambda r: (-r.relevance, r.report_id))
