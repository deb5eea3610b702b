"""Validation rule sets for JSON type conversion, and error codes for rejected records."""

from __future__ import annotations

from dataclasses import dataclass, replace

BAD_ENCODING = "BAD_ENCODING"
MALFORMED_JSON = "MALFORMED_JSON"
NOT_AN_OBJECT = "NOT_AN_OBJECT"
MISSING_REQUIRED = "MISSING_REQUIRED"
EXPECTED_RECORD = "EXPECTED_RECORD"
EXPECTED_ARRAY = "EXPECTED_ARRAY"
BAD_VALUE = "BAD_VALUE"

ERROR_CODES = (
    BAD_ENCODING,
    MALFORMED_JSON,
    NOT_AN_OBJECT,
    MISSING_REQUIRED,
    EXPECTED_RECORD,
    EXPECTED_ARRAY,
    BAD_VALUE,
)


@dataclass(frozen=True)
class Rules:
    """Validator options. The defaults are those used for batch loads.

    Attributes:
        envelope_key: An object under this key is unwrapped and used as the record (one level only).
        keep_nulls: Preserve nulls in optional fields. If false, nulls in top-level fields and
            their array elements are converted like other values: a string becomes ``None``, a
            boolean becomes false, and a number, date/time or array rejects the record.
        lenient_booleans: Treat any value other than ``true`` as false, not just ``false``.
        plain_times_only: Require the format ``2025-01-31 18:05:09``, with no ``T`` separator,
            fractional seconds or time zone.
        unknown_as_string: Convert fields of unknown type like STRING fields instead of keeping
            their JSON representation. The results differ for booleans.
        split_fields: Names of repeated fields that also accept a comma-separated string.
    """

    envelope_key: str | None = None
    keep_nulls: bool = True
    lenient_booleans: bool = False
    plain_times_only: bool = False
    unknown_as_string: bool = False
    split_fields: tuple[str, ...] = ("categories",)

    def keeping_nulls(self) -> Rules:
        """Return a copy of these rules that preserves nulls in optional fields."""
        return replace(self, keep_nulls=True)


BATCH_RULES = Rules()

STREAM_RULES = Rules(
    envelope_key="body",
    keep_nulls=False,
    lenient_booleans=True,
    plain_times_only=True,
    unknown_as_string=True,
    split_fields=(),
)

# For reprocessing rejected messages: unwrap the envelope, then apply the batch conversion rules.
RECOVERY_RULES = Rules(envelope_key="body")

RULE_SETS = {
    "batch": BATCH_RULES,
    "stream": STREAM_RULES,
    "stream_keep_nulls": STREAM_RULES.keeping_nulls(),
    "recovery": RECOVERY_RULES,
}
