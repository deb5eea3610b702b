"""Normalize chat records in various JSON layouts to canonical turns using built-in functions only.

A record's nested field paths, such as ``messages[].role``, are hashed into a schema fingerprint.
The fingerprint selects a :class:`Layout`, which defines where to find the turns. Only paths used by
at least one layout are hashed, so extra fields such as ids and scores are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    flatten,
    floor,
    lit,
    map_entries,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from starsieve.functions.binding import let
from starsieve.llm.documents import valid_utf8_text

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """A single turn, built by joining the non-empty ``fields`` with blank lines.

    No turn is produced if all the fields are null or missing.
    """

    role: str
    fields: tuple[str, ...]

    @property
    def paths(self) -> set[str]:
        return set(self.fields)

    def read(self, record: Column) -> Column:
        texts = [_get_field(record, path) for path in self.fields]
        text = concat_ws("\n\n", *(nullif(text, lit("")) for text in texts))
        is_present = coalesce(*texts).isNotNull()
        return when(is_present, array(_build_turn(lit(self.role), text))).otherwise(
            array()
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at ``path``. ``roles`` maps source roles to new names.

    If ``part_text`` is set, the text may be an array of parts, whose values for that field are joined.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    part_text: str | None = None

    @property
    def paths(self) -> set[str]:
        part_paths = [f"{self.text}[].{self.part_text}"] if self.part_text else []
        return {f"{self.path}[].{name}" for name in (self.role, self.text, *part_paths)}

    def read(self, record: Column) -> Column:
        def read_item(item: Column) -> Column:
            role = _get_field(item, self.role)
            text = _get_field(item, self.text)
            if self.roles:
                role_map = create_map(
                    *map(lit, chain.from_iterable(self.roles.items()))
                )
                role = coalesce(try_element_at(role_map, role), role)
            if self.part_text:
                parts = _get_field(item, self.text, "array<variant>")
                joined = array_join(
                    transform(parts, lambda p: _get_field(p, self.part_text)), ""
                )
                text = coalesce(joined, text)
            return _build_turn(role, text)

        return coalesce(
            transform(_get_field(record, self.path, "array<variant>"), read_item),
            array(),
        )


@dataclass(frozen=True)
class Layout:
    """The ordered turns of a record format. All paths not listed in ``optional`` are required."""

    name: str
    turns: tuple[Turn | TurnList, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return set().union(*(turn.paths for turn in self.turns))

    def shapes(self) -> Iterator[frozenset[str]]:
        """Yield every set of field paths that matches this layout."""
        for n_missing in range(len(self.optional) + 1):
            for missing_paths in combinations(self.optional, n_missing):
                yield frozenset(self.paths.difference(missing_paths))


_SYSTEM_PROMPT = Turn(SYSTEM, ("system",))

LAYOUTS = (
    Layout(
        "prompt",
        (_SYSTEM_PROMPT, Turn(USER, ("prompt",)), Turn(ASSISTANT, ("completion",))),
        optional=("system",),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_PROMPT,
            Turn(USER, ("instruction", "input")),
            Turn(ASSISTANT, ("output",)),
        ),
        optional=("system", "input"),
    ),
    Layout(
        "messages",
        (_SYSTEM_PROMPT, TurnList("messages", "role", "content", part_text="text")),
        optional=("system", "messages[].content[].text"),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_PROMPT,
            TurnList(
                "conversations", "from", "value", {"human": USER, "gpt": ASSISTANT}
            ),
        ),
        optional=("system",),
    ),
    Layout("turns", (TurnList("turns", "role", "text"),)),
)


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``fingerprint``, ``layout`` and ``turns`` for each JSON ``record``.

    Each turn has a ``role`` and ``text``, with nulls replaced by empty strings. Records that are
    null, are invalid JSON or match no layout get a null layout and turns; group them by fingerprint
    to find unsupported layouts. Rows are converted independently, without a shuffle.
    """
    path_sets = [path_set for layout in layouts for path_set in layout.shapes()]
    if len(set(path_sets)) < len(path_sets):
        raise ValueError("two layouts accept the same set of paths")
    known_paths = set().union(*path_sets)
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)

    record = col("record")
    fingerprint = col("fingerprint")
    root = struct(lit(None).cast("string").alias("path"), record.alias("value"))
    paths = array_intersect(
        _descendant_paths(array(root), max_depth), lit(sorted(known_paths))
    )
    # Explode a single-element array so Spark does not re-evaluate the expression at each reference.
    parsed = explode(array(try_parse_json(valid_utf8_text("record")))).alias("record")
    parsed_df = records_df.select("conv_id", parsed)
    parsed_df = parsed_df.withColumn(
        "fingerprint", explode(array(_schema_fingerprint(paths)))
    )

    layout_name = turns = when(lit(False), None)
    for layout in layouts:
        is_match = fingerprint.isin(
            [_schema_fingerprint(lit(sorted(s))) for s in layout.shapes()]
        )
        layout_name = layout_name.when(is_match, layout.name)
        turns = turns.when(
            is_match, concat(*(turn.read(record) for turn in layout.turns))
        )
    return parsed_df.select(
        "conv_id", fingerprint, layout_name.alias("layout"), turns.alias("turns")
    )


def collect_turns(
    turns_df: DataFrame, turns_per_segment: int | None = None
) -> DataFrame:
    """Aggregate ``conv_id``, ``turn``, ``role`` and ``text`` rows into ``turns`` per conversation.

    Each conversation becomes a single array. To bound its size, ``turns_per_segment`` splits it by
    turn number into one row per ``segment``, and the segments are aggregated by different tasks.

    Rows are sorted by turn (nulls last), then role and text. Null roles and texts become empty
    strings, duplicates are kept, and rows with a null ``conv_id`` form one conversation.
    """
    turn = col("turn")
    message = _build_turn(valid_utf8_text("role"), valid_utf8_text())
    sortable_turn = struct(
        turn.isNull().alias("lacks_turn"), turn, message.alias("said")
    )
    segment_cols = (
        [floor(turn / turns_per_segment).alias("segment")] if turns_per_segment else []
    )
    sorted_turns = sort_array(collect_list(sortable_turn))
    return turns_df.groupBy("conv_id", *segment_cols).agg(
        sorted_turns["said"].alias("turns")
    )


def _descendant_paths(nodes: Column, depth: int) -> Column:
    """Return the distinct paths up to ``depth`` levels below ``nodes`` (path/value structs)."""
    children = flatten(transform(nodes, _child_nodes))
    if depth == 1:
        return array_distinct(children["path"])
    return let(
        children,
        lambda level: array_union(level["path"], _descendant_paths(level, depth - 1)),
    )


def _child_nodes(node: Column) -> Column:
    def build_field_node(entry: Column) -> Column:
        path = concat_ws(
            ".", node["path"], regexp_replace(entry["key"], r"[.\[]", r"\\$0")
        )
        return struct(path.alias("path"), entry["value"].alias("value"))

    def build_element_node(value: Column) -> Column:
        return struct(
            concat_ws("", node["path"], lit("[]")).alias("path"), value.alias("value")
        )

    entries = map_entries(try_variant_get(node["value"], "$", "map<string, variant>"))
    elements = try_variant_get(node["value"], "$", "array<variant>")
    return coalesce(
        transform(entries, build_field_node),
        transform(elements, build_element_node),
        array(),
    )


def _schema_fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(sort_array(paths), "\n"))


def _get_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
