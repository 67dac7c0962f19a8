"""Reference SQL that defines the expected output of each job.

The files in each package's ``sql`` folder are DuckDB queries over the source tables, written for clarity rather
than scale. They document the jobs and the tests compare against them; no job runs them. Surrogate key values are
arbitrary, so the queries omit those columns.
"""

from collections.abc import Callable
from importlib.resources import files
from string import Template


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference query with the shared CTEs prepended, or None if it has no reference query."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return prepend_ctes(sql_file.read_text()) if sql_file.is_file() else None


def prepend_ctes(query: str) -> str:
    """Make a query self-contained by prepending the shared row state, fact and bridge CTEs."""
    sql_dir = files("wardhouse.schema") / "sql"
    star_template = Template((sql_dir / "facts_and_bridges.sql").read_text())
    ctes = [
        (sql_dir / "row_states.sql").read_text(),
        star_template.substitute(state=""),
        star_template.substitute(state="latest_"),
    ]
    return "WITH\n{}\nSELECT * FROM (\n{})".format(
        ",\n".join(map(str.strip, ctes)), query
    )
