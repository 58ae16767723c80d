"""Batch views whose hours come from several builds, so a change writes only what it touches.

A version of a batch view is either one build or a set of parts. Each part is a build of
:mod:`hashline.sources.batch_view` and the hours that it supplies. Replacing some hours takes a
build of them alone, takes them away from the parts that had them, and publishes the new set
of parts in one step. Hours that don't change are neither read nor written.

A version's parts are kept in the catalog, in a property of the version. Replacements of one
view must run one after the other.
"""

import dataclasses
import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hashline.sources.batch_view import (
    BATCH_COLUMNS,
    _quote,
    new_version_name,
    publish_batch_view,
    published_version,
)

PROPERTY = "hashline.parts"


@dataclass(frozen=True)
class Part:
    """The rows of ``table`` from hour ``since`` on and before ``before``, but for some days."""

    table: str
    since: str = ""
    before: str | None = None
    without: tuple[str, ...] = ()

    def sql(self) -> str:
        columns = ", ".join(map(_quote, BATCH_COLUMNS))
        conditions = [f"`date` < '{self.before}'"] if self.before else []
        if self.without:
            days = ", ".join(f"'{d}'" for d in self.without)
            conditions.append(f"substring(`date`, 1, 8) NOT IN ({days})")
        where = " WHERE " + " AND ".join(conditions) if conditions else ""
        return f"SELECT {columns} FROM {_quote(self.table)}{where}"


def parts_of(spark: SparkSession, version: str) -> list[Part]:
    """The parts of a version; a plain build is its own only part."""
    for row in spark.sql(f"SHOW TBLPROPERTIES {_quote(version)}").collect():
        if row["key"] == PROPERTY:
            return [Part(**{**p, "without": tuple(p["without"])}) for p in json.loads(row["value"])]
    return [Part(version)]


def _digits(*values: str) -> None:
    for value in values:
        if not (value.isascii() and value.isdigit()):
            raise ValueError(f"not a day or hour: {value!r}")


def replace_hours(
    spark: SparkSession,
    name: str,
    build: str,
    first_hour: str | None = None,
    days: list[str] | None = None,
) -> str:
    """Publish a finished build in place of all counts from ``first_hour`` on, or of those of ``days``.

    Returns the new version. The view changes with the last step alone, so a run that fails
    leaves it as it was. Rows of the view without a date are not carried over.
    """
    if (first_hour is None) == (days is None):
        raise ValueError("give either first_hour or days")
    _digits(*(days if first_hour is None else [first_hour]))
    current = published_version(spark, name)
    parts = parts_of(spark, current) if current else []
    if first_hour is not None:
        parts = [
            dataclasses.replace(p, before=min(p.before or first_hour, first_hour)) for p in parts if p.since < first_hour
        ]
        since = first_hour
    else:
        parts = [dataclasses.replace(p, without=tuple(sorted({*p.without, *days}))) for p in parts]
        since = min(days, default="")
    parts.append(Part(build, since))
    version = new_version_name(name)
    told = json.dumps([dataclasses.asdict(p) for p in parts])
    union = " UNION ALL ".join(p.sql() for p in parts)
    spark.sql(f"CREATE VIEW {_quote(version)} TBLPROPERTIES ('{PROPERTY}' = '{told}') AS {union}")
    publish_batch_view(spark, name, version)
    return version
