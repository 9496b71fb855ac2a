"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file each.

The files read the input tables as views named after the tables.  Tests run
them against the same Parquet files and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
