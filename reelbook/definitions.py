"""Reference SQL definitions of the queries, in DuckDB's dialect.

A ``.sql`` file next to each query's code is an unoptimised reference implementation that the tests
compare with the Spark output. Files are composed using two header comment directives:

* ``-- uses: a, b`` includes the definitions ``a`` and ``b`` as CTEs with those names.
* ``-- swaps: a = c`` substitutes the definition ``c`` wherever ``a`` is referenced.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _read_definition(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise LookupError(f"no SQL definition is named {name}")


def _parse_directive(text: str, keyword: str) -> list[str]:
    lines = re.findall(rf"^-- {keyword}: (.+)$", text, re.MULTILINE)
    return [item for line in lines for item in line.split(", ")]


def build_standalone_sql(text: str) -> str:
    """Build a self-contained statement over the input tables by inlining dependencies as CTEs."""
    overrides = dict(item.split(" = ") for item in _parse_directive(text, "swaps"))
    ctes = {name: definition(replacement) for name, replacement in overrides.items()}

    def add_dependencies(sql: str) -> None:
        for name in _parse_directive(sql, "uses"):
            if name in ctes:
                continue
            body = _read_definition(name)
            if _parse_directive(body, "swaps"):
                body = build_standalone_sql(body)
            else:
                add_dependencies(body)
            ctes[name] = body

    add_dependencies(text)
    if not ctes:
        return text
    clauses = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{text})"


def definition(name: str) -> str:
    """Return the standalone reference SQL for the named query."""
    return build_standalone_sql(_read_definition(name))
