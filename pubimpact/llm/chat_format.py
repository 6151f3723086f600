"""Format multimodal conversations for training, using only column expressions.

    [SYSTEM]Be brief.[/SYSTEM][INST]What is this?
    <|image|>[/INST][REPLY]A heron.</s>

A visitor renders each content part as text or a placeholder. Text is escaped by doubling
backslashes and inserting a backslash after the first character of each control string, so it
cannot inject turn delimiters or attachment placeholders. `unescape_control_strings` restores the
original text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    greatest,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from pubimpact.llm.documents import text_or_empty

# Schema of a turn's `parts` column. Each part type uses only a subset of the fields.
PARTS_SCHEMA = (
    "array<struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)

# Opening and closing delimiters by role. Other roles are written between ROLE_OPEN and ROLE_CLOSE.
TURN_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
OTHER_CLOSE = "[/TURN]"
PLACEHOLDERS = {kind: f"<|{kind}|>" for kind in ("image", "audio", "document", "file")}
CONTROL_STRINGS = (
    *(delimiter for delimiters in TURN_DELIMITERS.values() for delimiter in delimiters),
    *(ROLE_OPEN, ROLE_CLOSE, OTHER_CLOSE, "<s>"),
    *PLACEHOLDERS.values(),
)

TURNS_PER_SEGMENT = 256


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts as fragments and computes the token count of each attachment."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as a struct of `kind`, `piece` (its formatted text), `uri` and `tokens`."""
        kind = coalesce(part["type"], lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(_make_attachment_fragment("file", part, lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part with its control strings escaped."""
        return _make_fragment(
            "text",
            escape_control_strings(coalesce(part["text"], lit(""))),
            lit(None),
            lit(0),
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per full or partial patch."""
        patches_x, patches_y = (
            greatest(ceil(part[dimension] / self.patch_pixels), lit(0))
            for dimension in ("width", "height")
        )
        return _make_attachment_fragment("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting a fixed number of tokens per second."""
        frames = ceil(part["seconds"] * self.tokens_per_second).try_cast("int")
        return _make_attachment_fragment("audio", part, frames)

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        return _make_attachment_fragment(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )


def escape_control_strings(text: Column) -> Column:
    """Escape backslashes and control strings in `text`."""
    prefix_pattern = "|".join(
        f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS
    )
    return regexp_replace(text, rf"(?=[\\\[<])(?:\\|{prefix_pattern})", r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    """Reverse `escape_control_strings`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def wrap_text_as_parts(turns: DataFrame) -> DataFrame:
    """Convert each turn's `text` column to a `parts` array with a single text part."""
    part = struct(lit("text"), text_or_empty(), *[lit(None)] * 5)
    return turns.select(
        "conv_id", "turn", "role", array(part).cast(PARTS_SCHEMA).alias("parts")
    )


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` into one output row per `segment`.

    A segment covers `turns_per_segment` consecutive turn numbers, so very long conversations are
    distributed across tasks; concatenating the segments in order gives the full text. Each has
    `n_turns`, `formatted`, `loss_spans` (the assistant's text parts), `attachments` (`kind`, `uri`
    and `tokens` of each placeholder, in order) and `attachment_tokens`. Spans have a 0-based
    `start` and a `length`, both in code points of `formatted`.

    Turns are sorted by number, then by role and content; duplicate rows count as separate turns.
    Turns with a null number go last, in the null segment. A null role is treated as "", null parts
    and texts as empty, a null part type as text, and an unknown type as a file. An attachment
    without a valid size counts as one token. Rows with a null `conv_id` form one conversation.
    Empty input gives empty output.
    """
    role = coalesce("role", lit(""))
    rendered_parts = transform(
        coalesce("parts", array()), lambda part: visitor.visit(part)
    )
    turn = struct("turn", role.alias("role"), rendered_parts.alias("parts"))
    segments = (
        turns.groupBy(
            "conv_id", floor(col("turn") / turns_per_segment).alias("segment")
        )
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .withColumn("pieces", flatten(transform("turns", _build_turn_fragments)))
        .withColumn("spans", _compute_spans(col("pieces")))
    )
    loss_spans = F.filter("spans", lambda span: span["learned"])
    attachment_spans = F.filter("spans", lambda span: span["kind"].isin(*PLACEHOLDERS))
    return segments.select(
        "conv_id",
        "segment",
        size("turns").cast("long").alias("n_turns"),
        array_join("pieces.piece", "").alias("formatted"),
        _select_struct_fields(loss_spans, "start", "length").alias("loss_spans"),
        _select_struct_fields(
            attachment_spans, "kind", "uri", "tokens", "start", "length"
        ).alias("attachments"),
        aggregate("pieces.tokens", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "attachment_tokens"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the `role` and unescaped `text` of each turn."""
    closing_delimiters = [closing for _, closing in TURN_DELIMITERS.values()] + [
        OTHER_CLOSE
    ]

    def parse_turn(chunk: Column) -> Column:
        fields = split(substr(chunk, lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE))
        turn = struct(
            unescape_control_strings(fields[0]).alias("role"),
            unescape_control_strings(fields[1]).alias("text"),
        )
        for role, (opening, _) in TURN_DELIMITERS.items():
            text = unescape_control_strings(substr(chunk, lit(len(opening) + 1))).alias(
                "text"
            )
            known_role_turn = struct(lit(role).alias("role"), text)
            turn = when(chunk.startswith(opening), known_role_turn).otherwise(turn)
        return turn

    chunks = split(formatted, "|".join(map(re.escape, closing_delimiters)))
    return transform(array_remove(chunks, ""), parse_turn)


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Concatenate the text covered by `spans`, without separators, and unescape it."""
    texts = transform(
        spans, lambda span: formatted.substr(span["start"] + 1, span["length"])
    )
    return unescape_control_strings(array_join(texts, ""))


def _make_fragment(kind: str, text: Column, uri: Column, tokens: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        text.alias("piece"),
        uri.cast("string").alias("uri"),
        tokens.cast("long").alias("tokens"),
    )


def _make_attachment_fragment(kind: str, part: Column, tokens: Column) -> Column:
    return _make_fragment(
        kind, lit(PLACEHOLDERS[kind]), part["uri"], greatest(tokens, lit(1))
    )


def _build_turn_fragments(turn: Column) -> Column:
    """Return a turn's delimiters and parts in order, each with a `learned` loss-mask flag."""

    def make_delimiter(text: Column) -> Column:
        return array(_make_fragment("mark", text, lit(None), lit(0)))

    opening = concat(
        lit(ROLE_OPEN), escape_control_strings(turn["role"]), lit(ROLE_CLOSE)
    )
    closing = lit(OTHER_CLOSE)
    for role, delimiters in TURN_DELIMITERS.items():
        opening = when(turn["role"] == role, delimiters[0]).otherwise(opening)
        closing = when(turn["role"] == role, delimiters[1]).otherwise(closing)

    def prepend_newline(part: Column, index: Column) -> Column:
        # The newline also prevents adjacent text parts from combining into a control string.
        return when(index == 0, array(part)).otherwise(
            array_append(make_delimiter(lit("\n")), part)
        )

    parts = flatten(transform(turn["parts"], prepend_newline))
    is_assistant = turn["role"] == "assistant"
    return transform(
        concat(make_delimiter(opening), parts, make_delimiter(closing)),
        lambda fragment: fragment.withField(
            "learned", is_assistant & (fragment["kind"] == "text")
        ),
    )


def _compute_spans(fragments: Column) -> Column:
    """Replace each fragment's text with its `start` offset and `length`."""
    starts = aggregate(
        fragments["piece"],
        array(lit(0)).cast("array<int>"),
        lambda acc, text: array_append(acc, element_at(acc, -1) + length(text)),
    )

    def to_span(fragment: Column, start: Column) -> Column:
        span = fragment.withField("start", start).withField(
            "length", length(fragment["piece"])
        )
        return span.dropFields("piece")

    return zip_with(fragments, F.slice(starts, 1, size(fragments)), to_span)


def _select_struct_fields(structs: Column, *field_names: str) -> Column:
    return transform(
        structs, lambda item: struct(*[item[n].alias(n) for n in field_names])
    )
