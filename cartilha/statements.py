"""Reference implementations of the jobs in plain DuckDB SQL.

The ``.sql`` file next to a job's code computes its expected result from the input tables and is
not designed to scale. Tests compare each job against its reference query. A ``$name`` placeholder
expands to the named statement as a subquery.
"""

from pathlib import Path
from string import Template


def load_sql_statements() -> dict[str, str]:
    """Return all SQL statements keyed by name, with placeholders expanded."""
    paths = sorted(Path(__file__).parent.rglob("*.sql"))
    templates = {
        path.stem: Template(path.read_text(encoding="utf-8")) for path in paths
    }

    def expand(name: str) -> str:
        template = templates[name]
        subqueries = {ref: f"(\n{expand(ref)})" for ref in template.get_identifiers()}
        return template.substitute(subqueries)

    return {name: expand(name) for name in templates}
