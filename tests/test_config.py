"""Parsing the column configuration."""

from sheetfold.sources.config import RecordSchema, build_alias_table, load_schema_table
from tests.helpers import schema_lines


def test_parse_lines(spark):
    lines = [
        "tube-number: Order ID, Tube Number",
        "",
        "first-name: First Name",
        "last-name: Last Name\t",
        "appt: Appointment Time, Time: HH:MM",
        "symptoms:  Any symptoms?",
        "no colon here",
        "location: Site, Lab",
        "lab: Performing Lab, Lab",
    ]
    table = load_schema_table(schema_lines(spark, lines)).orderBy("position").collect()
    assert [(r.position, r.marker, r.standard, r.aliases) for r in table] == [
        (1, "tube-number", "Order ID", ["Tube Number"]),
        (2, "first-name", "First Name", []),
        (3, "last-name", "Last Name", []),
        (4, "appt", "Appointment Time", ["Time: HH:MM"]),
        (5, "symptoms", "Any symptoms?", []),
        (6, "location", "Site", ["Lab"]),
        (7, "lab", "Performing Lab", ["Lab"]),
    ]
    aliases = dict((r.alias, r.marker) for r in build_alias_table(load_schema_table(schema_lines(spark, lines))).collect())
    assert aliases["Lab"] == "lab"
    assert aliases["Time: HH:MM"] == "appt"
    assert "order id" not in aliases


def test_schema_roles(spark):
    s = RecordSchema.from_lines(schema_lines(spark, ["tube-number: Order ID", "first-name: Given", "last-name: Surname"]))
    assert (s.id_col, s.first_col, s.last_col, s.dob_col) == ("order_id", "given", "surname", None)


def test_missing_role_is_an_error(spark):
    try:
        RecordSchema.from_lines(schema_lines(spark, ["tube-number: Order ID", "first-name: First Name"]))
    except ValueError as e:
        assert "last-name" in str(e)
    else:
        raise AssertionError("missing role accepted")
