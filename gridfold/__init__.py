"""gridfold: Spark jobs for spreadsheet-fed field-visit dashboards.

The library turns raw visit reports, a site registry with its change log,
hosted-sheet cells with their edit log, uploaded workbooks and service-zone
polygons into typed tables, filtered summaries, chart-ready aggregates and
map layers.  Every operator is a plain function over ``DataFrame`` objects so
that Catalyst sees one declarative plan; Python runs on executors only where
a file format (xlsx) or a Unicode rule (NFC) has no JVM equivalent.
"""

from gridfold.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
