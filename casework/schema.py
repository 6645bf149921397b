"""Declared schema and constraint specification of the case-management database.

Everything the jobs need to know about the twelve tables lives here as plain
Python data: column types, required columns, keys, references, allowed value
lists and maximum text lengths. Operators take these specs as arguments, so the
same checks run on any table that follows the layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_ID = T.LongType()
_DATE = T.DateType()
_TEXT = T.StringType()
_INT = T.IntegerType()
# Entry times are stored without a time zone; the day part is read as written.
_STAMP = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "department": _schema(("did", _ID), ("dname", _TEXT), ("budget", _INT)),
    "judge": _schema(
        ("judge_id", _ID), ("jname", _TEXT), ("jrole", _TEXT), ("contacts", T.ArrayType(_TEXT))
    ),
    "personnel": _schema(
        ("personnel_id", _ID),
        ("p_name", _TEXT),
        ("p_role", _TEXT),
        ("start_date", _DATE),
        ("end_date", _DATE),
        ("clearance_lvl", _INT),
        ("did", _ID),
        ("contacts", T.ArrayType(_TEXT)),
    ),
    "staff_role": _schema(
        ("personnel_id", _ID), ("role", _TEXT), ("role_no", _ID), ("oversee_did", _ID)
    ),
    "case_record": _schema(
        ("case_id", _ID),
        ("open_date", _DATE),
        ("close_date", _DATE),
        ("investigation_tid", _ID),
        ("assigned_staff", T.ArrayType(_ID)),
        ("recorded_at", _STAMP),
    ),
    "crime_type": _schema(("case_id", _ID), ("crime_type", _TEXT)),
    "warrant": _schema(
        ("warrant_id", _ID),
        ("warrant_type", _TEXT),
        ("issue_date", _DATE),
        ("exp_date", _DATE),
        ("case_id", _ID),
    ),
    "handled_by": _schema(("warrant_id", _ID), ("personnel_id", _ID), ("judge_id", _ID)),
    "case_event": _schema(
        ("case_event_id", _ID),
        ("case_id", _ID),
        ("event_type", _TEXT),
        ("event_date", _DATE),
        ("notes", _TEXT),
        ("participants", T.ArrayType(_ID)),
        ("recorded_at", _STAMP),
    ),
    "evidence_items": _schema(
        ("evidence_id", _ID),
        ("case_id", _ID),
        ("storage_loct", _TEXT),
        ("evidence_type", _TEXT),
        ("collection_date", _DATE),
    ),
    "lab_analysis": _schema(
        ("analysis_id", _ID),
        ("evidence_id", _ID),
        ("case_id", _ID),
        ("personnel_id", _ID),
        ("technique_used", _TEXT),
        ("analysis_date", _DATE),
        ("findings", _TEXT),
    ),
    "chain_of_custody": _schema(
        ("custody_id", _ID),
        ("evidence_id", _ID),
        ("case_id", _ID),
        ("custody_timestamp", _TEXT),
        ("transfer_reason", _TEXT),
        ("handlers", T.ArrayType(_ID)),
        ("recorded_at", _STAMP),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Feeds that add to a table of the database but are no part of its declared schema.
FEEDS: dict[str, T.StructType] = {
    "custody_date": _schema(("custody_id", _ID), ("transfer_date", _DATE)),
}


def row_id_column(table: str) -> str:
    """The first column of a table, used to point at a row in reports."""
    return SCHEMAS[table].fieldNames()[0]


# Columns that must never be null: declared NOT NULL or part of a primary key.
REQUIRED: dict[str, tuple[str, ...]] = {
    "department": ("did", "dname"),
    "judge": ("judge_id", "jname", "jrole"),
    "personnel": ("personnel_id", "p_name", "start_date", "did"),
    "staff_role": ("personnel_id", "role", "role_no"),
    "case_record": ("case_id", "investigation_tid"),
    "crime_type": ("case_id", "crime_type"),
    "warrant": ("warrant_id", "warrant_type", "issue_date", "exp_date", "case_id"),
    "handled_by": ("warrant_id", "personnel_id", "judge_id"),
    "case_event": ("case_event_id", "case_id", "event_type", "event_date"),
    "evidence_items": ("evidence_id", "case_id", "evidence_type", "collection_date"),
    "lab_analysis": ("analysis_id", "analysis_date", "personnel_id", "case_id", "evidence_id"),
    "chain_of_custody": ("custody_id", "custody_timestamp", "transfer_reason"),
}

# Primary keys and UNIQUE constraints, one tuple of columns per key.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "department": (("did",), ("dname",)),
    "judge": (("judge_id",),),
    "personnel": (("personnel_id",),),
    "staff_role": (("personnel_id", "role"), ("role", "role_no")),
    "crime_type": (("case_id", "crime_type"),),
    "warrant": (("warrant_id",),),
    "case_event": (("case_event_id", "case_id"),),
    "evidence_items": (("evidence_id", "case_id"),),
    "lab_analysis": (("analysis_id",), ("personnel_id", "evidence_id", "case_id")),
    "chain_of_custody": (("custody_id",),),
}


@dataclass(frozen=True)
class Reference:
    """A column (or every element of a list column) that must name an existing id."""

    table: str
    column: str
    target: str
    target_column: str
    is_list: bool = False
    # What deleting the referenced row does: "cascade" deletes the referring row,
    # "restrict" forbids the delete, "remove" drops the id from a list column.
    on_delete: str = "cascade"


REFERENCES: tuple[Reference, ...] = (
    Reference("crime_type", "case_id", "case_record", "case_id"),
    Reference("warrant", "case_id", "case_record", "case_id"),
    Reference("case_event", "case_id", "case_record", "case_id"),
    Reference("evidence_items", "case_id", "case_record", "case_id"),
    Reference("lab_analysis", "case_id", "case_record", "case_id"),
    Reference("chain_of_custody", "case_id", "case_record", "case_id"),
    Reference("lab_analysis", "evidence_id", "evidence_items", "evidence_id"),
    Reference("chain_of_custody", "evidence_id", "evidence_items", "evidence_id"),
    Reference("staff_role", "personnel_id", "personnel", "personnel_id"),
    Reference("handled_by", "personnel_id", "personnel", "personnel_id"),
    Reference("lab_analysis", "personnel_id", "personnel", "personnel_id", on_delete="restrict"),
    Reference("case_record", "assigned_staff", "personnel", "personnel_id", is_list=True, on_delete="remove"),
    Reference("case_event", "participants", "personnel", "personnel_id", is_list=True, on_delete="remove"),
    Reference("chain_of_custody", "handlers", "personnel", "personnel_id", is_list=True, on_delete="remove"),
    Reference("personnel", "did", "department", "did", on_delete="restrict"),
    Reference("staff_role", "oversee_did", "department", "did", on_delete="restrict"),
    Reference("handled_by", "warrant_id", "warrant", "warrant_id"),
    Reference("handled_by", "judge_id", "judge", "judge_id"),
)

# Columns that identify a row's content: rows equal in them are exact copies.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "case_record": ("case_id", "recorded_at"),
    "case_event": ("case_event_id",),
    "chain_of_custody": ("custody_id",),
}

# Allowed values of the coded text columns, as declared by the schema's CHECK constraints.
WARRANT_TYPES = (
    "Search", "Arrest", "Seizure", "Detention", "Surveillance",
    "Tracking", "Wiretap", "Subpoena", "Device Search", "Data Access",
)
EVENT_TYPES = (
    "interrogation", "search", "court filing", "Suspect handling", "Witness interview",
    "Scene search", "Evidence collection", "Surveillance operation", "Area canvass",
    "Stakeout operation", "Lead update", "Tip received",
)
EVIDENCE_TYPES = ("weapon", "digital file", "biological sample", "physical", "chemical")
TRANSFER_REASONS = (
    "sent to lab", "stored", "retrieved for court", "archived", "destroyed",
    "transferred to another department",
)
TECHNIQUES = (
    "DNA profiling", "Blood typing", "Fingerprint comparison", "Footprint analysis",
    "Drug testing", "Bullet comparison", "Firearm examination", "Toxicology test",
    "Explosive residue", "Gunshot residue", "Computer forensics", "Network analysis",
    "Trace detection", "Evidence preservation", "Scene reconstruction",
)
JUDGE_ROLES = ("Chief Judge", "Trial Judge", "Magistrate", "Justice", "Appellate", "Senior Judge")

# The three specialised staff roles; a person may hold at most one of them.
ROLES = ("detective", "forensic_analyst", "administrative_staff")

VALUE_LISTS: dict[tuple[str, str], tuple[str, ...]] = {
    ("warrant", "warrant_type"): WARRANT_TYPES,
    ("case_event", "event_type"): EVENT_TYPES,
    ("evidence_items", "evidence_type"): EVIDENCE_TYPES,
    ("chain_of_custody", "transfer_reason"): TRANSFER_REASONS,
    ("lab_analysis", "technique_used"): TECHNIQUES,
    ("judge", "jrole"): JUDGE_ROLES,
}

# Numeric CHECK constraints as (low, high) bounds, None meaning unbounded; low is exclusive
# when the constraint is a strict comparison.
RANGES: dict[tuple[str, str], tuple[int | None, int | None, bool]] = {
    ("department", "budget"): (0, None, True),
    ("personnel", "clearance_lvl"): (1, 4, False),
}

# Declared VARCHAR lengths, in characters. List columns limit each entry.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "department": {"dname": 30},
    "judge": {"jname": 15, "jrole": 15, "contacts": 100},
    "personnel": {"p_name": 20, "p_role": 20, "contacts": 100},
    "crime_type": {"crime_type": 20},
    "warrant": {"warrant_type": 15},
    "case_event": {"event_type": 25, "notes": 100},
    "evidence_items": {"storage_loct": 50, "evidence_type": 20},
    "lab_analysis": {"technique_used": 30, "findings": 100},
    "chain_of_custody": {"transfer_reason": 35},
}

# Columns that hold a time of day as HH:mm:ss text.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {"chain_of_custody": ("custody_timestamp",)}

# Column defaults applied when an incoming batch omits the column entirely.
DEFAULTS: dict[str, dict[str, tuple[object, T.DataType]]] = {
    "personnel": {"clearance_lvl": (4, _INT)},
}
