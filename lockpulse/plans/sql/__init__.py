"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the named query's result over the stored
tables registered as views under their own names. The tests run the file in
DuckDB and compare it with the Spark job's output. ``pct`` is written out as
exact integer hundredths, as in :mod:`lockpulse.functions.rates`.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

REFERENCE_SQL = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
