"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each statement is stored next to its query as ``<name>.sql``. It is written for clarity rather
than scale, and the tests compare the two results. A ``-- uses: a, b`` header on the first line
declares dependencies on other statements, which are included as CTEs.
"""

from functools import cache
from pathlib import Path

USES_PREFIX = "-- uses:"


@cache
def statement_files() -> dict[str, Path]:
    """Return the package's SQL file paths, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Load a statement and its dependencies as one query over views of the extract's tables."""
    cte_bodies: dict[str, str] = {}

    def collect_ctes(statement_name: str) -> None:
        sql = statement_files()[statement_name].read_text(encoding="utf-8")
        if sql.startswith(USES_PREFIX):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(USES_PREFIX).split(","):
                collect_ctes(dependency.strip())
        cte_bodies.setdefault(statement_name, sql.strip())

    collect_ctes(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body}\n)"
        for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
