"""A character-by-character reference CSV loader, used to verify the Spark implementation."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from freightlens.sources.schemas import SOURCE_TABLES, TableSpec

# Maps each parser state to its next state on (quote, comma, any other character).
STATE_TRANSITIONS = {
    "start": ("quoted", "start", "bare"),
    "bare": (None, "start", "bare"),
    "quoted": ("closed", "quoted", "quoted"),
    "closed": ("quoted", "start", None),
}


def split(text: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in text:
        previous_state = state
        state = STATE_TRANSITIONS[state][{'"': 0, ",": 1}.get(character, 2)]
        if state is None:
            return None
        if state == "start":
            fields.append("")
        elif character != '"' or previous_state == "closed":
            fields[-1] += character
    return None if state == "quoted" else fields


def split_records(text: str, max_lines: int = 10**9) -> list[tuple[int, str]]:
    """Split a file's contents into ``(starting line number, record text)`` pairs."""
    lines = text.removesuffix("\n").split("\n")
    records = []
    start = 0
    while start < len(lines):
        end, state = start, "start"
        while end == start or (
            state == "quoted" and end < min(len(lines), start + max_lines)
        ):
            for character in lines[end].removesuffix("\r"):
                state = (
                    state
                    and STATE_TRANSITIONS[state][{'"': 0, ",": 1}.get(character, 2)]
                )
            end += 1
        if state in (None, "quoted"):
            end = start + 1
        records.append((start, "\n".join(lines[start:end]).removesuffix("\r")))
        start = end
    return records


def load_file(text: str, spec: TableSpec) -> tuple[list[tuple], list[str]]:
    """Parse a CSV file with a header and return its valid rows and raw rejected records."""
    header, *records = (
        record for _, record in split_records(text.removeprefix("\ufeff"))
    )
    column_names = [spec.column_for(name) for name in split(header) or []]
    is_header_valid = all(column_names.count(column) == 1 for column in spec.columns)
    rows, rejected = [], []
    for record in filter(None, records):
        fields = split(record)
        try:
            if not is_header_valid or fields in (None, split(header)):
                raise ValueError(record)
            values = dict(zip(column_names, fields, strict=True))
            rows.append(
                tuple(cast_value(values[c.name], c.dataType) for c in spec.schema)
            )
        except ValueError:
            rejected.append(record)
    return rows, rejected


def cast_value(text: str, data_type: DataType) -> object:
    if not text or isinstance(data_type, StringType):
        return text or None
    if isinstance(data_type, (TimestampNTZType, DateType)):
        is_date = isinstance(data_type, DateType)
        timestamp_text = f"{text} 00:00:00" if is_date and len(text) == 10 else text
        timestamp = datetime.strptime(timestamp_text, "%Y-%m-%d %H:%M:%S")
        if timestamp.isoformat(" ") == timestamp_text:
            return timestamp.date() if is_date else timestamp
    else:
        parts = text.removeprefix("-").split(".")
        if all(part.isascii() and part.isdigit() for part in parts):
            if isinstance(data_type, DecimalType) and len(parts) <= 2:
                step = Decimal(10) ** -data_type.scale
                value = Decimal(text).quantize(step, ROUND_HALF_UP, Context(prec=500))
                if abs(value) < 10 ** (data_type.precision - data_type.scale):
                    return value
            else:
                limit = 2**15 if isinstance(data_type, ShortType) else 2**31
                if -limit <= int(text) < limit:
                    return int(text)
    raise ValueError(text)


def parse_record(
    text: str, spec: TableSpec
) -> tuple[dict | None, str | None, str | None]:
    """Return ``(typed row, rejection reason, invalid column)``, with None where not applicable."""
    fields = split(text)
    if fields is None:
        return None, "bad_quoting", None
    if len(fields) != len(spec.columns):
        return None, "field_count", None
    row = {}
    for field, column in zip(fields, spec.schema):
        try:
            row[column.name] = cast_value(field, column.dataType)
        except ValueError:
            return None, "bad_value", column.name
    return row, None, None


def parse_records(records, spec: TableSpec) -> list[tuple]:
    """Parse one table's records into ``(record, row, reason, invalid column)`` in arrival order."""
    table_records = [
        r for r in sorted(records) if r.source_table == spec.name and r.record_no != 0
    ]
    return [
        (record, *parse_record(record.record_text, spec)) for record in table_records
    ]


def load_with_constraints(records) -> tuple[dict[str, list[dict]], dict[str, Counter]]:
    """Enforce constraints and return each table's loaded rows and record counts by outcome."""
    loaded, outcome_counts, seen_keys = {}, {}, {}
    for name, spec in SOURCE_TABLES.items():
        loaded[name], outcome_counts[name], seen_keys[name] = [], Counter(), set()
        for _, row, reason, _ in parse_records(records, spec):
            key = () if reason else tuple(row[column] for column in spec.primary_key)
            if reason:
                outcome = "malformed"
            elif None in key or row.get("customer_unique_id", "") is None:
                outcome = "null_key"
            elif row.get("review_score") not in (None, 1, 2, 3, 4, 5):
                outcome = "bad_score"
            elif any(
                row[c] and (row[c],) not in seen_keys[t]
                for c, t in spec.foreign_keys.items()
            ):
                outcome = "orphaned"
            elif key and key in seen_keys[name]:
                outcome = "duplicate_key"
            else:
                outcome = "loaded"
                seen_keys[name].add(key)
                loaded[name].append(row)
            outcome_counts[name][outcome] += 1
    return loaded, outcome_counts
