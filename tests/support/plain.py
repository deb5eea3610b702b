"""Pure-Python, row-by-row reference implementation of the load rules, for testing Spark jobs."""

import json
import re
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from typing import NamedTuple


@dataclass(frozen=True)
class Rules:
    streaming: bool
    unwrap: bool
    keep_nulls: bool


BATCH = Rules(streaming=False, unwrap=False, keep_nulls=True)
STREAM = Rules(streaming=True, unwrap=True, keep_nulls=False)
STREAM_KEEPING_NULLS = replace(STREAM, keep_nulls=True)
RECOVERY = replace(BATCH, unwrap=True)

DATETIME_PATTERN = re.compile(
    r"(\d{4})-(\d\d?)-(\d\d?)"
    r"(?:(?P<joint>[ T])(\d\d?):(\d\d?):(\d\d?)(?:\.(?P<fraction>\d+))?"
    r"(?P<zone>Z|[+-]\d\d?:\d\d?)?)?",
    re.ASCII,
)
NEVER_NULL_IN_STREAMS = {
    "INTEGER",
    "FLOAT",
    "NUMERIC",
    "BIGNUMERIC",
    "TIMESTAMP",
    "DATETIME",
}


class ValidationResult(NamedTuple):
    row: dict | None
    code: str | None = None
    path: str | None = None


class ValidationError(Exception):
    """Raised with an error code and field path when a value fails validation."""


def parse_json_object(raw: str | bytes) -> dict | str:
    """Parse the input as a JSON object, returning an error code on failure."""
    try:
        text = raw.decode() if isinstance(raw, bytes) else raw
        value = json.loads(text, parse_float=number, parse_constant=int)
    except UnicodeDecodeError:
        return "BAD_ENCODING"
    except ValueError:
        return "MALFORMED_JSON"
    return value if isinstance(value, dict) else "NOT_AN_OBJECT"


def verdict(raw: str | bytes, fields: list[dict], rules: Rules) -> ValidationResult:
    doc = parse_json_object(raw)
    if isinstance(doc, str):
        return ValidationResult(None, doc)
    if rules.unwrap and isinstance(doc.get("body"), dict):
        doc = doc["body"]
    return validate_object(doc, fields, rules)


def validate_object(doc: dict, fields: list[dict], rules: Rules) -> ValidationResult:
    try:
        return ValidationResult(
            {
                f["name"]: conform(doc.get(f["name"]), f, f["name"], rules)
                for f in fields
            }
        )
    except ValidationError as error:
        return ValidationResult(None, *error.args)


def conform(value, field: dict, path: str, rules: Rules):
    field_type = field["type"]
    match field.get("mode", "NULLABLE"), field_type, value:
        case "REQUIRED", _, None:
            raise ValidationError("MISSING_REQUIRED", path)
        case "ELEMENT", "RECORD", None:
            raise ValidationError("EXPECTED_RECORD", path)
        case _, _, None if rules.keep_nulls:
            return None
        case "REPEATED", _, str() if (
            field["name"] == "categories" and not rules.streaming
        ):
            return conform(
                list(filter(None, map(str.strip, value.split(",")))), field, path, rules
            )
        case "REPEATED", _, list():
            element_field = field | {"mode": "ELEMENT"}
            return [
                conform(item, element_field, f"{path}[{i}]", rules)
                for i, item in enumerate(value)
            ]
        case "REPEATED", _, _:
            raise ValidationError("EXPECTED_ARRAY", path)
        case _, "RECORD" | "DATE", None:
            return None
        case _, "RECORD", dict():
            nested_result = validate_object(
                value, field["fields"], replace(rules, keep_nulls=True)
            )
            if nested_result.code:
                raise ValidationError(
                    nested_result.code, f"{path}.{nested_result.path}"
                )
            return nested_result.row
        case _, "RECORD", _:
            raise ValidationError("EXPECTED_RECORD", path)
    try:
        return scalar(value, field_type, rules.streaming)
    except (ValueError, OverflowError) as error:
        raise ValidationError("BAD_VALUE", path) from error


def scalar(value, field_type: str, streaming: bool):
    match field_type, value:
        case "INTEGER", int() | float() if -(2**63) <= int(value) < 2**63:
            return int(value)
        case "INTEGER", str() if re.fullmatch(r"\s*[+-]?[0-9]+\s*", value):
            return scalar(int(value), field_type, streaming)
        case "FLOAT" | "NUMERIC" | "BIGNUMERIC", int() | float():
            return float(value)
        case "FLOAT" | "NUMERIC" | "BIGNUMERIC", str() if re.fullmatch(
            r"[\s0-9eE.+-]+", value
        ):
            return float(value)
        case "BOOLEAN", _ if streaming or str(value).lower() in ("true", "false"):
            return str(value).lower() == "true"
        case "TIMESTAMP", int() | float():
            elapsed = timedelta(microseconds=round(Decimal(value) * 1_000_000))
            return datetime(1970, 1, 1, tzinfo=UTC) + elapsed
        case "TIMESTAMP" | "DATETIME" | "DATE", str():
            return parse_temporal(value, field_type, streaming)
        case _ if field_type in NEVER_NULL_IN_STREAMS | {"BOOLEAN", "DATE"}:
            raise ValueError(value)
        case _, bool() if field_type != "STRING" and not streaming:
            return json_text(value)
        case _, str() | bool() | None:
            return str(value)
    return json_text(value)


def parse_temporal(text: str, field_type: str, streaming: bool) -> date | datetime:
    match = DATETIME_PATTERN.fullmatch(text)
    if not match:
        raise ValueError(text)
    parsed_date = date(*map(int, match.group(1, 2, 3)))
    is_streaming_format = (
        match["joint"] == " " and not match["fraction"] and not match["zone"]
    )
    if field_type == "DATE" and not match["joint"]:
        return parsed_date
    if (
        field_type == "DATE"
        or (streaming and not is_streaming_format)
        or (field_type == "DATETIME" and match["zone"])
    ):
        raise ValueError(text)
    micros = int((match["fraction"] or "").ljust(6, "0")[:6])
    local_datetime = datetime(
        *parsed_date.timetuple()[:3],
        *(int(n or 0) for n in match.group(5, 6, 7)),
        micros,
    )
    if field_type == "DATETIME":
        return local_datetime
    zone = (match["zone"] or "Z").replace("Z", "+0:0")
    hours, minutes = map(int, zone[1:].split(":"))
    offset = timedelta(hours=hours, minutes=minutes) * (-1 if zone[0] == "-" else 1)
    return local_datetime.replace(tzinfo=timezone(offset)).astimezone(UTC)


def number(text: str) -> int | float:
    """Parse a JSON float, converting whole numbers like 4.0 to int unless they have an exponent."""
    return int(Decimal(text)) if re.fullmatch(r"-?\d+\.0+", text) else float(text)


def json_text(value) -> str:
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def json_kind(value) -> str:
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "number")
