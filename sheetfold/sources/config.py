"""The column configuration: standard record, header aliases and key roles.

A configuration line reads ``marker: Standard Header, alias, alias ...``.  The
marker is a stable name used by the program, the first spelling is the
standard header shown in the report, and every spelling is accepted as a
header for that column.  Parsing runs on Spark; the parsed table is one row
per report column, so the driver may hold it to shape the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.text import snake_case, strip_whitespace

# Markers with a role in the merge: the record key and the two parts of the
# person key.  The date of birth is only reported on, never a default key.
RECORD_KEY = "tube-number"
FIRST_NAME = "first-name"
LAST_NAME = "last-name"
BIRTH_DATE = "date-of-birth"
IDENTITY_MARKERS = (RECORD_KEY, FIRST_NAME, LAST_NAME)
ROLE_MARKERS = (RECORD_KEY, FIRST_NAME, LAST_NAME, BIRTH_DATE)

_BIG = 1 << 30


def load_schema_table(schema_lines: DataFrame) -> DataFrame:
    """Parse configuration lines into (position, marker, standard, aliases).

    Lines are taken in ``line_no`` order; blank lines and lines without a
    colon are skipped.  A line splits at its first colon; the rest splits at
    every comma and each piece is stripped.  ``position`` is the 1-based rank
    among kept lines and fixes the report's column order.
    """
    line = F.col("line")
    colon = F.instr(line, ":")
    pieces = F.transform(F.split(F.substring(line, colon + 1, _BIG), ",", -1), strip_whitespace)
    # The configuration holds one line per report column, so one ordered
    # window over it is cheap.
    order = Window.orderBy("line_no")
    return (
        schema_lines
        .filter((strip_whitespace(line) != "") & (colon > 0))
        .select(
            F.row_number().over(order).cast("int").alias("position"),
            strip_whitespace(F.substring(line, 1, colon - 1)).alias("marker"),
            F.get(pieces, 0).alias("standard"),
            F.filter(F.slice(pieces, 2, _BIG), lambda a: a != "").alias("aliases"),
        )
    )


def build_alias_table(schema_table: DataFrame) -> DataFrame:
    """Every accepted header spelling and the marker it maps to.

    A spelling listed on several lines belongs to the line with the highest
    position.  Spellings are exact text: no case folding.
    """
    spellings = schema_table.select(
        "position", "marker", F.explode(F.concat(F.array("standard"), "aliases")).alias("alias")
    )
    return spellings.groupBy("alias").agg(F.max_by("marker", "position").alias("marker"))


@dataclass(frozen=True)
class Field:
    position: int
    marker: str
    standard: str
    aliases: tuple[str, ...]

    @property
    def name(self) -> str:
        """Column name inside plans and in the report: the header in snake case."""
        return snake_case(self.standard)


@dataclass(frozen=True)
class RecordSchema:
    """The parsed configuration, held on the driver to shape plans."""

    fields: tuple[Field, ...]
    aliases: tuple[tuple[str, str], ...]

    @classmethod
    def from_lines(cls, schema_lines: DataFrame) -> "RecordSchema":
        table = load_schema_table(schema_lines)
        rows = table.orderBy("position").collect()
        aliases = tuple(sorted((r.alias, r.marker) for r in build_alias_table(table).collect()))
        seen: dict[str, Field] = {}
        for r in rows:
            # A repeated marker keeps its first line; the issue is reported by
            # the configuration check.
            if r.marker not in seen:
                seen[r.marker] = Field(r.position, r.marker, r.standard, tuple(r.aliases))
        schema = cls(tuple(seen.values()), aliases)
        missing = [m for m in IDENTITY_MARKERS if m not in schema.by_marker]
        if missing:
            raise ValueError(f"configuration lacks the role markers {missing}")
        return schema

    @property
    def by_marker(self) -> dict[str, Field]:
        return {f.marker: f for f in self.fields}

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def markers(self) -> list[str]:
        return [f.marker for f in self.fields]

    def column(self, marker: str) -> str:
        return self.by_marker[marker].name

    @property
    def id_col(self) -> str:
        return self.column(RECORD_KEY)

    @property
    def first_col(self) -> str:
        return self.column(FIRST_NAME)

    @property
    def last_col(self) -> str:
        return self.column(LAST_NAME)

    @property
    def dob_col(self) -> str | None:
        f = self.by_marker.get(BIRTH_DATE)
        return f.name if f else None

    @property
    def value_names(self) -> list[str]:
        """All columns except the record key."""
        return [n for n in self.names if n != self.id_col]

    @property
    def alias_map(self) -> dict[str, str]:
        return dict(self.aliases)
