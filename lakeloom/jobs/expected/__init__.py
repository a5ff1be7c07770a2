"""Expected job results, defined independently of Spark as DuckDB SQL over the input tables."""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def expected_sql(name: str) -> str:
    """Read `<name>.sql`, recursively inlining each `@part` reference from `parts/` as a subquery."""
    sql = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"@(\w+)", lambda match: f"(\n{expected_sql(f'parts/{match[1]}')})", sql
    )
