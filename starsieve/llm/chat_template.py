r"""Convert canonical turns to and from training text with a loss mask, using built-in functions only.

    <s>[SYS] Be brief. [/SYS][INST] Hello [/INST][ANS] Hi</s>[ROLE] tool [SAYS] 42 [/ROLE]

Control strings in a text or role are escaped with a backslash after their first character, so
``</s>`` becomes ``<\/s>``. Already escaped ones get an additional backslash. This prevents content
from closing its turn or opening another. All other text is unchanged, and escaping is lossless.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    lit,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from starsieve.functions.binding import let
from starsieve.llm.chat_layouts import ASSISTANT, SYSTEM, USER

BOS_TOKEN = "<s>"

# Opening and closing markers per role. Any other role is written by name between generic markers.
ROLE_MARKERS = {
    SYSTEM: ("[SYS] ", " [/SYS]"),
    USER: ("[INST] ", " [/INST]"),
    ASSISTANT: ("[ANS] ", "</s>"),
}
_BEFORE_ROLE = "[ROLE] "
_AFTER_ROLE = " [SAYS] "
_OTHER_CLOSER = " [/ROLE]"

_OPENING_MARKERS = [*(prefix for prefix, _ in ROLE_MARKERS.values()), _BEFORE_ROLE]
_CLOSING_MARKERS = [*(suffix for _, suffix in ROLE_MARKERS.values()), _OTHER_CLOSER]

CONTROL_STRINGS = tuple(
    marker.strip()
    for marker in (BOS_TOKEN, *_OPENING_MARKERS, _AFTER_ROLE, *_CLOSING_MARKERS)
)

# Matches the first character of a control string, whether escaped or not.
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)


def format_conversations(conversations_df: DataFrame) -> DataFrame:
    """Apply the chat template to ``turns``, returning ``conv_id``, ``formatted`` and ``loss_spans``.

    Each span has the zero-based ``start`` and ``length`` of an assistant message in UTF-8 bytes.
    Null roles and texts become empty strings. An empty ``turns`` array yields only the BOS token,
    and a null array yields nulls. Rows are formatted independently, without a shuffle.
    """
    text = concat(lit(BOS_TOKEN), array_join(transform("turns", _format_turn), ""))
    formatted_df = conversations_df.select(
        "conv_id", explode(array(text)).alias("formatted")
    )
    return formatted_df.withColumn("loss_spans", _find_loss_spans(col("formatted")))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of turns."""

    def parse_turn(turn: Column) -> Column:
        custom_role = substr(
            substring_index(turn, _AFTER_ROLE, 1), lit(len(_BEFORE_ROLE) + 1)
        )
        role = prefix_length = when(lit(False), None)
        for name, (prefix, _) in ROLE_MARKERS.items():
            role = role.when(turn.startswith(prefix), name)
            prefix_length = prefix_length.when(turn.startswith(prefix), len(prefix))
        prefix_length = prefix_length.otherwise(
            F.length(custom_role) + len(_BEFORE_ROLE + _AFTER_ROLE)
        )
        text = unescape(substr(turn, prefix_length + 1))
        return struct(
            role.otherwise(unescape(custom_role)).alias("role"), text.alias("text")
        )

    raw_turns = split(
        substr(formatted, lit(len(BOS_TOKEN) + 1)),
        "|".join(map(re.escape, _CLOSING_MARKERS)),
    )
    return transform(array_remove(raw_turns, ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                substring(text_bytes, span["start"] + 1, span["length"]).cast("string")
            )

        return array_join(transform(loss_spans, extract_span), "")

    return let(formatted.cast("binary"), concat_spans)


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"(?=[<\[])({_CONTROL_START_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"(?=[<\[])({_CONTROL_START_PATTERN})\\", "$1")


def _format_turn(turn: Column) -> Column:
    role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
    prefix = suffix = when(lit(False), None)
    for name, (role_prefix, role_suffix) in ROLE_MARKERS.items():
        prefix = prefix.when(role == name, role_prefix)
        suffix = suffix.when(role == name, role_suffix)
    custom_prefix = concat(lit(_BEFORE_ROLE), escape(role), lit(_AFTER_ROLE))
    return concat(
        prefix.otherwise(custom_prefix), escape(text), suffix.otherwise(_OTHER_CLOSER)
    )


def _find_loss_spans(formatted: Column) -> Column:
    """Return the byte spans enclosed by assistant markers. Escaping rules out false matches."""
    prefix, suffix = ROLE_MARKERS[ASSISTANT]

    def append_offset(offsets: Column, segment: Column) -> Column:
        return array_append(
            offsets, element_at(offsets, -1) + octet_length(segment) + len(prefix)
        )

    def build_span(start: Column, segment: Column) -> Column:
        length = octet_length(substring_index(segment, suffix, 1))
        return struct(start.alias("start"), length.alias("length"))

    def build_spans(segments: Column) -> Column:
        offsets = aggregate(segments, array(lit(0)).cast("array<int>"), append_offset)
        return F.slice(zip_with(offsets, segments, build_span), 2, size(segments) - 1)

    return let(split(formatted, re.escape(prefix)), build_spans)
