"""Independent DuckDB statements of what some queries return.

Each ``.sql`` file beside this module is written against the landed topics
registered as views named ``app_log``, ``trade_binlog`` and
``catalog_binlog``; tests compare the Spark query with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ORACLE_SQL = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
