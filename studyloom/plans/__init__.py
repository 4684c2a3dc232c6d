"""End-to-end jobs: read the tables under ``data_dir``, compose operators, return a DataFrame.

Each job has the signature ``job(spark, data_dir, **parameters)``; the
parameters default to ``as_of = 2024-02-07`` and ``cutoff = 60`` course days.
Beside the jobs lie ``.sql`` files: DuckDB statements that state what a job
returns over the same tables (registered as views under their names). The
test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def check_sql(name: str) -> str:
    """The DuckDB statement that states what the job ``name`` returns."""
    return (_HERE / "sql" / f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
