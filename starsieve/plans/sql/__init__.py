"""Reference DuckDB queries that define the expected output of the plans over typed tables.

Each file is named after its plan and references the dataset's tables by name. The SQL is written
for clarity rather than scale; the tests compare each plan against its reference query.
"""

import re
from importlib.resources import files

# A name in braces expands to that plan's SQL, as in "WITH listed AS ({dedupe_businesses})".
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def definition(plan_name: str) -> str:
    """Return a plan's SQL with all includes expanded recursively."""
    sql = files(__name__).joinpath(f"{plan_name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: definition(match[1]), sql)


def defined_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
