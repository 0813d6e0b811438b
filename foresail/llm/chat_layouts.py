"""Normalize chat records from different JSON layouts to one schema: a list of turns, each with a role and text.

A record's *fingerprint* is the hash of its nested field paths, such as ``messages[].role``. The fingerprint selects a
layout, a declarative mapping to the role and text fields. Supporting a new layout only requires a new entry.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.llm.text import map_text_batches


@dataclass(frozen=True)
class Turn:
    """A rule that extracts one turn, joining the values at the ``text`` paths with blank lines.

    The role is either fixed or read from ``role_path``. An optional turn is skipped if none of its paths has a value.
    """

    text: tuple[str, ...]
    role: str = ""
    role_path: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class ForEach:
    """A rule that applies ``turns`` to each element of a list, with paths relative to the element."""

    path: str
    turns: tuple[Turn | ForEach, ...]


@dataclass(frozen=True)
class ChatLayout:
    """Turn extraction rules for records with all the ``required`` paths, plus a mapping to canonical role names."""

    name: str
    required: frozenset[str] | set[str]
    turns: tuple[Turn | ForEach, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM_TURN = Turn(("system", "system_prompt"), "system", optional=True)
_EXCHANGE_TURNS = (Turn(("prompt",), "user"), Turn(("response",), "assistant"))
_PREAMBLE_TURNS = (_SYSTEM_TURN, ForEach("history[]", _EXCHANGE_TURNS))

# The first matching layout is used.
LAYOUTS = (
    ChatLayout(
        "messages",
        {"messages[].role"},
        (
            _SYSTEM_TURN,
            ForEach(
                "messages[]",
                (Turn(("content", "content[].text", "text"), role_path="role"),),
            ),
        ),
    ),
    ChatLayout(
        "speakers",
        {"conversations[].from", "conversations[].value"},
        (
            _SYSTEM_TURN,
            ForEach("conversations[]", (Turn(("value",), role_path="from"),)),
        ),
        {"human": "user", "gpt": "assistant"},
    ),
    ChatLayout(
        "parts",
        {"contents[].role", "contents[].parts[].text"},
        (ForEach("contents[]", (Turn(("parts[].text",), role_path="role"),)),),
        {"model": "assistant"},
    ),
    ChatLayout(
        "instruction_output",
        {"instruction", "output"},
        (
            *_PREAMBLE_TURNS,
            Turn(("instruction", "input"), "user"),
            Turn(("output",), "assistant"),
        ),
    ),
    ChatLayout(
        "instruction_response",
        {"instruction", "response"},
        (
            *_PREAMBLE_TURNS,
            Turn(("instruction", "context"), "user"),
            Turn(("response",), "assistant"),
        ),
    ),
    ChatLayout(
        "prompt_response", {"prompt", "response"}, (*_PREAMBLE_TURNS, *_EXCHANGE_TURNS)
    ),
    ChatLayout(
        "prompt_completion",
        {"prompt", "completion"},
        (
            *_PREAMBLE_TURNS,
            Turn(("prompt",), "user"),
            Turn(("completion",), "assistant"),
        ),
    ),
    ChatLayout(
        "question_answer",
        {"question", "answer"},
        (*_PREAMBLE_TURNS, Turn(("question",), "user"), Turn(("answer",), "assistant")),
    ),
)

_RESULT_SCHEMA = "struct<fingerprint: string, layout: string, turns: array<struct<role: string, text: string>>>"
_ARROW_RESULT_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
    }
)


def normalize_conversations(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns, derived from a column of JSON strings or structs.

    Field order, values and list lengths do not affect the fingerprint, and fields a layout does not reference are
    ignored. Null roles and texts become empty strings. Records that match no layout are kept with a null layout and
    null turns; null or malformed JSON records also get a null fingerprint. Existing output columns are overwritten.
    """
    layout_cache: dict[str, ChatLayout | None] = {}

    def parse_record(text: bytes) -> tuple:
        try:
            record = json.loads(
                text, parse_int=str, parse_float=str, parse_constant=str
            )
            paths = set(_iter_field_paths(record))
        except (ValueError, RecursionError):
            return None, None, None
        fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)))
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = next(
                (layout for layout in layouts if layout.required <= paths), None
            )
        if (layout := layout_cache[fingerprint]) is None:
            return fingerprint, None, None
        return (
            fingerprint,
            layout.name,
            list(_extract_turns(record, layout.turns, layout.roles)),
        )

    source = (
        F.col(column) if dict(records.dtypes)[column] == "string" else F.to_json(column)
    )
    parsed = map_text_batches(
        lambda texts: pa.array(map(parse_record, texts), _ARROW_RESULT_TYPE),
        source,
        _RESULT_SCHEMA,
    )
    return records.withColumns(
        {name: parsed[name] for name in _ARROW_RESULT_TYPE.names}
    )


def count_by_layout(normalized: DataFrame) -> DataFrame:
    """Return ``n_records`` per ``fingerprint`` and ``layout``. A null layout indicates a missing mapping."""
    return normalized.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("n_records")
    )


def collect_turns(df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``turns`` per ``conv_id`` and ``part``.

    Very long conversations are split into parts by turn number, so no single row or task holds all of one. Null roles
    and texts become empty strings, and null turn numbers sort first. Duplicate rows are kept as separate turns, and
    ties on turn number are broken by role and text.
    """
    turn = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    numbered = df.select(
        "conv_id", part, F.struct("turn", turn.alias("said")).alias("numbered")
    )
    return numbered.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("numbered"))["said"].alias("turns")
    )


def _iter_field_paths(value: Any, path: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")
    else:
        yield path


def _extract_values(record: Any, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _extract_strings(record: Any, paths: Sequence[str]) -> list[str]:
    """Return the strings at ``paths``, replacing unpaired surrogates (allowed in JSON but not in UTF-8) with ``?``."""
    values = (value for path in paths for value in _extract_values(record, path))
    texts = (
        json.dumps(value) if isinstance(value, bool) else value for value in values
    )
    return [
        text.encode(errors="replace").decode()
        for text in texts
        if isinstance(text, str)
    ]


def _extract_turns(
    record: Any, rules: Sequence[Turn | ForEach], role_map: Mapping[str, str]
) -> Iterator[tuple[str, str]]:
    for rule in rules:
        if isinstance(rule, ForEach):
            for element in _extract_values(record, rule.path):
                yield from _extract_turns(element, rule.turns, role_map)
        elif (texts := _extract_strings(record, rule.text)) or not rule.optional:
            role = (
                "".join(_extract_strings(record, [rule.role_path]))
                if rule.role_path
                else rule.role
            )
            yield role_map.get(role, role), "\n\n".join(filter(None, texts))
