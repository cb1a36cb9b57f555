"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named after the query it states and reads the tables as views
of the same names. The tests run them in DuckDB and compare with Spark.
"""

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
