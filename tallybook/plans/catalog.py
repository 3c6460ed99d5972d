"""Look up reports and their reference SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# A report takes a Spark session and a data directory. Any additional parameters have defaults.
ReportFunction = Callable[..., DataFrame]

SUBJECTS = tuple(
    "eventlog shop buyers traffic cohorts revenue ads retail listings streams requests".split()
)


def get_subject_reports(subject: str) -> dict[str, ReportFunction]:
    """Return the report functions for a subject, keyed by name."""
    module = import_module(f"{__package__}.{subject}.reports")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_reports() -> dict[str, ReportFunction]:
    """Return all report functions, keyed by name."""
    return {
        name: report
        for subject in SUBJECTS
        for name, report in get_subject_reports(subject).items()
    }


def get_report_arguments(report: ReportFunction) -> list[str]:
    """Return a report's optional parameter names: any of days, item, buyer, month and patterns."""
    return list(inspect.signature(report).parameters)[2:]


def run_report(
    spark: SparkSession, name: str, data_dir: str, **kwargs: object
) -> DataFrame:
    """Run a report by name. Arguments that are omitted or None use the report's defaults."""
    report = get_all_reports().get(name)
    if report is None:
        raise ValueError(f"there is no report named {name}")
    overrides = {key: value for key, value in kwargs.items() if value is not None}
    if unknown_args := sorted(overrides.keys() - get_report_arguments(report)):
        raise ValueError(f"{name} takes no {' or '.join(unknown_args)}")
    return report(spark, data_dir, **overrides)


def read_sql_definition(name: str) -> str | None:
    """Return a report's independent DuckDB reference query over the input tables, or None if it has none.

    The query is read from NAME.sql in the report's package. Each {{other}} placeholder expands to the query in other.sql.
    """
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{read_sql_definition(match[1])})", template
    )
