"""Format chat turns as training text with a loss mask, and parse them back, using built-in Spark functions."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    Roles and texts are escaped by doubling each backslash and inserting a backslash after the first character of each
    marker. Markers therefore never appear in content, so it cannot inject a turn or be tokenized as a control token.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = self.opening, self.separator, self.closing
        suffixes = "".join(marker[1:] for marker in markers)
        has_prefix_conflict = sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers)
        if has_prefix_conflict or any(
            len(marker) < 2 or "\\" in marker or marker[0] in suffixes
            for marker in markers
        ):
            raise ValueError(
                "Markers need two or more characters and no backslash, and must be unable to overlap"
            )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template markers in the text."""
        markers = self.opening, self.separator, self.closing
        first_char_patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        ]
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substring_index(rendered, self.separator, 1)
            text = F.substring_index(
                F.substring_index(rendered, self.separator, -1), self.closing, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.opening)), ""), parse_turn
        )


def format_turns(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``formatted``, the rendered ``turns`` column, and ``loss_spans``, the offsets of the ``learned_role`` texts.

    Spans have zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets in code points. Null roles and texts
    become empty strings, and null turns produce nulls. Concatenating a conversation's formatted parts gives the text
    of the whole conversation. Existing output columns are overwritten.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(F.coalesce(turn[name], F.lit("")))
            for name in ("role", "text")
        )
        header = F.concat(F.lit(template.opening), role, F.lit(template.separator))
        is_loss_target = turn["role"] == template.learned_role
        return F.struct(
            header.alias("head"), text.alias("text"), is_loss_target.alias("learned")
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["text"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["learned"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.closing)).alias("length"), spans.alias("spans")
        )

    turns = F.transform("turns", render_turn)
    texts = F.transform(
        turns,
        lambda turn: F.concat(turn["head"], turn["text"], F.lit(template.closing)),
    )
    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    spans = F.aggregate(turns, initial, accumulate_spans)["spans"]
    return conversations.withColumns(
        {"formatted": F.array_join(texts, ""), "loss_spans": spans}
    )


def audit_formatted_turns(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums per conversation from only the formatted output, keyed by ``conv_id`` and ``part``.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns``. ``loss_sha256`` hashes the
    ``loss_chars`` unescaped code points in the loss spans. Parts are parsed before the shuffle and then hashed
    incrementally in order, so a whole conversation never has to be held in memory.
    """

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substring("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    turns = template.parse("formatted")
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = formatted.select(
        "conv_id",
        "part",
        F.size(turns).alias("n_turns"),
        F.concat_ws("", lines).alias("transcript"),
        F.concat_ws("", F.transform("loss_spans", extract_span_text)).alias("loss"),
        F.length("formatted").alias("n_chars"),
    )
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_make_digest_mapper(schema), schema)
    )


def _make_digest_mapper(
    schema: StructType,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    row_type = pa.struct(to_arrow_schema(schema))

    def compute_digest(conv_id: object, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        n_chars = 0
        for part in parts:
            if part["n_chars"] is not None:
                turns_hash.update(part["transcript"].encode())
                loss_hash.update(part["loss"].encode())
                n_turns += part["n_turns"]
                loss_chars += len(part["loss"])
                n_chars += part["n_chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )

    def digest_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            compute_digest(*conversation)
            for conversation in groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(islice(results, 4_096)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return digest_sorted_batches
