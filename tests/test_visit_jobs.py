"""Dashboard jobs over visits and sites on small made-up tables, against plain Python."""

from __future__ import annotations

import math
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from types import SimpleNamespace as Row

import pytest

from gridfold.plans import charts, maps, registry, sites, summaries
from gridfold.sources.tables import VISIT_COLUMNS
from tests.small_tables import SITE_ROWS, distinct, made_reports, plain, versions

REPORTS = [Row(**dict(zip(VISIT_COLUMNS, r))) for r in made_reports()]


def code(text):
    return None if text is None else text.strip().upper()


def label(text, none=None):
    return " ".join((text or "").lower().split()) or none


def score(row):
    return None if row.score is None or math.isnan(row.score) else row.score


def rounded(rows) -> Counter:
    """Rows as a multiset, numbers to nine places."""
    return Counter(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else plain(v) for v in r) for r in rows)


def by_site(rows) -> dict:
    out = defaultdict(list)
    for r in rows:
        out[code(r.site_code)].append(r)
    return out


def matched(rows) -> list[tuple]:
    """Each row with every registered site of its code."""
    return [(r, s) for r in rows for s in SITE_ROWS if r.site_code is not None and code(s[1]) == code(r.site_code)]


def facets():
    counts = Counter((c, label(getattr(r, c))) for r in REPORTS for c in ("status", "priority", "source"))
    return [(*k, n, n / len(REPORTS)) for k, n in counts.items()]


def melted():
    good = [(r, r.props and r.props.startswith('{"')) for r in REPORTS]
    return [(r.report_id, r.ingested_at, m, v) for r, ok in good
            for m, v in (("score", score(r)), ("ph", 7.5 if ok else None), ("flow_lpm", None))]


def shares():
    found = matched(distinct())
    sites_of, regions = Counter((s[0], code(s[4])) for _, s in found), Counter(code(s[4]) for _, s in found)
    return [(site, region, n, n / regions[region]) for (site, region), n in sites_of.items()]


def filled():
    everything, groups = [v for r in REPORTS if (v := score(r)) is not None], by_site(REPORTS)
    means = {s: [v for r in rows if (v := score(r)) is not None] for s, rows in groups.items()}
    return [(r.report_id, r.ingested_at, code(r.site_code), score(r) if score(r) is not None else statistics.fmean(
        means[code(r.site_code)] or everything), score(r) is None) for r in REPORTS]


def latest_versions():
    return [(r[0], r[1], r[2], r[3], r[6], r[8], r[13], len(v)) for v in versions().values() for r in [v[-1]]]


def single_versions():
    return [(r[0], r[1], r[2], r[3], r[6], r[8]) for v in versions().values() if len(v) == 1 for r in v]


def interpolated():
    out = []
    for site, rows in by_site(distinct()).items():
        if site is None:
            continue
        rows.sort(key=lambda r: (r.submitted_at, r.ingested_at, r.report_id))
        for i, r in enumerate(rows):
            before = next((x for x in reversed(rows[:i]) if score(x) is not None), None)
            after, value = next((x for x in rows[i + 1:] if score(x) is not None), None), score(r)
            if value is None and before and after:
                span = (after.submitted_at - before.submitted_at) / timedelta(seconds=1)
                share = (r.submitted_at - before.submitted_at) / timedelta(seconds=1) / span if span else 0
                value = before.score + (after.score - before.score) * share
            out.append((r.submitted_at, value is not None, score(r) is None and value is not None))
    return out


def current():
    groups = defaultdict(list)
    for v in versions().values():
        r = Row(**dict(zip(VISIT_COLUMNS, v[-1])))
        if r.site_code is not None:
            groups[code(r.site_code)].append(r)
    last = {s: max(rows, key=lambda r: (r.submitted_at, r.report_id)) for s, rows in groups.items()}
    return [(s, r.report_id, r.submitted_at, label(r.status), score(r), len(groups[s])) for s, r in last.items()]


def unknown():
    known = {code(s[1]) for s in SITE_ROWS}
    return [(r.report_id, r.ingested_at, r.site_code) for r in REPORTS if code(r.site_code) not in known]


def tags():
    out = []
    for r in distinct():
        items = [t.strip().lower() for t in (r.tags or "").replace(",", ";").split(";") if t.strip()]
        out += [(r.report_id, r.ingested_at, i, t) for i, t in enumerate(items)] or [(r.report_id, r.ingested_at, None, None)]
    return out


def inspectors():
    return [(name, n, 1) for name, n in Counter(
        label(r.inspector and unicodedata.normalize("NFC", r.inspector), "unknown") for r in distinct()).items()]


def histogram():
    bins = Counter((label(r.status, "unknown"), min(19, int(r.known // 5))) for r in distinct() if r.known is not None)
    return [(s, b, 5.0 * b, 5.0 * b + 5, n) for (s, b), n in bins.items()]


def zscores():
    out = []
    for site, rows in by_site(r for r in distinct() if r.known is not None and r.site_code is not None).items():
        values = [r.known for r in rows]
        sd = statistics.stdev(values) if len(values) > 1 else 0
        out += [(site, r.report_id, r.ingested_at, r.known, (r.known - statistics.fmean(values)) / sd if sd else None)
                for r in rows]
    return out


def stacked():
    months = defaultdict(Counter)
    for r in distinct():
        months[r.submitted_at.date().replace(day=1)][label(r.status, "unknown")] += 1
    out = []
    for month, counts in months.items():
        below = 0
        for status, n in sorted(counts.items()):
            total = counts.total()
            out.append((month, status, n, below, below + n, below / total, (below + n) / total))
            below += n
    return out


def joined():
    pairs, codes = matched(REPORTS), {code(r.site_code) for r in REPORTS}
    return ([(r.report_id, r.ingested_at, s[0], "both") for r, s in pairs]
            + [(*u[:2], None, "left_only") for u in unknown()]
            + [(None, None, s[0], "right_only") for s in SITE_ROWS if code(s[1]) not in codes])


@pytest.mark.parametrize("job, want, columns", [
    (summaries.facet_value_counts, facets, "*"), (summaries.melt_visit_measures, melted, "*"),
    (summaries.share_of_region, shares, "*"), (sites.fill_missing_scores, filled, "*"),
    (sites.dedupe_visit_reports, latest_versions, "*"), (sites.drop_conflicting_reports, single_versions, "*"),
    (sites.interpolate_scores, interpolated, "submitted_at, score is not null, interpolated"),
    (sites.current_site_status, current, "*"), (sites.visits_unknown_sites, unknown, "*"),
    (summaries.explode_visit_tags, tags, "*"), (summaries.top_inspectors_other, inspectors, "*"),
    (charts.score_histogram, histogram, "*"), (sites.score_zscores_per_site, zscores, "*"),
    (charts.stacked_status_by_month, stacked, "*"),
    (sites.join_visits_sites, joined, "report_id, ingested_at, site_id, side")], ids=lambda x: getattr(x, "__name__", ""))
def test_job_equals_plain_python(spark, base, job, want, columns):
    assert rounded(job(spark, base).selectExpr(*columns.split(", ")).collect()) == rounded(want())


def test_sites_by_visit_and_place(spark, base):
    visited, last = {code(r.site_code) for r in REPORTS}, max(r.submitted_at for r in REPORTS)
    assert {r.site_id for r in sites.sites_never_visited(spark, base).collect()} == {
        s[0] for s in SITE_ROWS if code(s[1]) not in visited}
    assert all(r.last_visit is None or last - r.last_visit > timedelta(days=90)
               for r in sites.overdue_sites(spark, base).collect())
    assert maps.viewport_sites(spark, base).count() == 0
    found = {r.site_id: r.matched for r in sites.search_sites(spark, base).collect()}
    assert found == {9: ["category"]}


def test_registry_before_and_after_changes(spark, base):
    got = Counter((r.site_id, r.change) for r in registry.registry_snapshot_diff(spark, base).collect())
    assert got == Counter([(1, "removed"), (1, "added"), (2, "removed"), (2, "added"), (3, "removed"), (4, "kept"),
                           (5, "kept"), (9, "kept"), (20, "added"), (70_000, "added")])
    stacked_rows = registry.stack_site_sources(spark, base).collect()
    assert Counter((r.origin, r.site_id, r.change_seq) for r in stacked_rows) == Counter(
        [("registry", s[0], None) for s in SITE_ROWS] + [("changes", 70_000, 7), ("changes", 20, 8)])


def test_dates_reach_the_scan_and_notes_are_not_shuffled(spark, base):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(submitted_at" in plan(summaries.kpi_period_delta(spark, base))
    for job in (summaries.dashboard_region_summary, summaries.kpi_period_delta):
        shuffled = [line for line in plan(job(spark, base)).splitlines() if "partial_first" in line]
        assert shuffled and not any("notes" in line for line in shuffled)
