"""Encode and decode papers as JSON messages. Decoding supports streaming and batch DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
)

from pubimpact.functions.cells import format_classes, format_date, list_size
from pubimpact.functions.json_values import JsonValue, quote_numbers
from pubimpact.functions.text import empty_to_null
from pubimpact.operators.papers import PAPER_KEY, cast_cells
from pubimpact.operators.parsing import with_pushdown_barrier, with_json
from pubimpact.operators.relational import deduplicate_by_key
from pubimpact.schemas import (
    ARTICLE_BATCH,
    INDEX_WEIGHT,
    PAPER_FIELDS,
    PAPER_VALUES,
    TOPIC_PREFIX,
)

PAPERS_PER_MESSAGE = 50

_ID_KEY = PAPER_FIELDS["paper_id"]
_CLASS_KEY = PAPER_FIELDS["class_list"]
_PAPER_PAYLOAD_SCHEMA = "struct<{}>".format(
    ", ".join(
        f"{k}: {'variant' if k == _CLASS_KEY else 'string'}"
        for k in PAPER_FIELDS.values()
    )
)


def _paper_struct(**values: Column) -> Column:
    return struct(*[values[name].alias(key) for name, key in PAPER_FIELDS.items()])


def _to_json_payload(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "false"}).alias("payload")


def build_record_messages(accepted_records: DataFrame) -> DataFrame:
    """Build one message per accepted record, routed to its year's topic and keyed by file path."""
    paper = _paper_struct(
        paper_id=col("record_id"),
        public_date=col("date_text"),
        source_weight=lit(INDEX_WEIGHT),
        author_count=col("author_count"),
        citation_count=col("citation_count").cast("string"),
        ref_count=col("ref_count_text"),
        class_list=col("classes"),
    )
    return accepted_records.select(
        concat(lit(TOPIC_PREFIX), col("batch_year").cast("string")).alias("topic"),
        col("file_path").alias("msg_key"),
        _to_json_payload(paper),
    )


def build_site_messages(
    papers: DataFrame, papers_per_message: int = PAPERS_PER_MESSAGE
) -> DataFrame:
    """Batch site papers by `ordinal` into size-limited array messages, keyed by their first id."""
    paper = _paper_struct(
        paper_id=col("paper_id"),
        public_date=format_date(col("public_date")),
        source_weight=col("source_weight"),
        author_count=col("author_count"),
        citation_count=col("citation_count"),
        ref_count=col("ref_count"),
        class_list=col("class_code"),
    )
    sorted_papers = array_sort(collect_list(struct("ordinal", paper.alias("paper"))))[
        "paper"
    ]
    message_no = ceil(col("ordinal") / papers_per_message).alias("message_no")
    ids = col("papers")[_ID_KEY]
    return (
        papers.groupBy(message_no)
        .agg(sorted_papers.alias("papers"))
        .select(
            "message_no",
            lit(TOPIC_PREFIX + ARTICLE_BATCH).alias("topic"),
            array_size("papers").alias("paper_count"),
            element_at(ids, 1).alias("first_id"),
            element_at(ids, -1).alias("last_id"),
            _to_json_payload(col("papers")),
        )
        .withColumn("msg_key", col("first_id"))
    )


def _parse_payloads(messages: DataFrame) -> DataFrame:
    return with_json(messages, "document", quote_numbers(col("payload")))


def _payload_elements() -> Column:
    """Return the payload as an array, wrapping a single value. Non-object elements become null."""
    document = JsonValue.parsed("document")
    return coalesce(
        document.cast(f"array<{_PAPER_PAYLOAD_SCHEMA}>"),
        array(document.cast(_PAPER_PAYLOAD_SCHEMA)),
    )


def _has_id(element: Column) -> Column:
    return empty_to_null(element[_ID_KEY]).isNotNull()


def decode(messages: DataFrame) -> DataFrame:
    """Return one row per message with its `elements` and a dead letter for each invalid element.

    Each entry in `letters` has a `reason` and a `pos`, which is 0 if the whole message cannot be
    parsed. The `payload` is kept only for messages with dead letters, and only once per message.
    """
    is_unparseable = col("document").isNull()
    message_error = when(col("payload").isNull(), "no_payload").when(
        is_unparseable, "bad_json"
    )

    def build_dead_letter(element: Column, index: Column) -> Column:
        reason = when(element.isNull(), "not_object").when(~_has_id(element), "no_id")
        return struct((index + 1).alias("pos"), reason.alias("reason"))

    errors = when(
        is_unparseable,
        array(struct(lit(0).alias("pos"), message_error.alias("reason"))),
    )
    errors = errors.otherwise(
        F.filter(
            transform("elements", build_dead_letter), lambda x: x["reason"].isNotNull()
        )
    )
    decoded = with_pushdown_barrier(
        _parse_payloads(messages), "elements", _payload_elements()
    )
    return decoded.withColumn("letters", errors).select(
        "topic",
        "msg_offset",
        "elements",
        "letters",
        when(size("letters") > 0, col("payload")).alias("payload"),
    )


def extract_paper_cells(decoded: DataFrame) -> DataFrame:
    """Explode decoded messages into one row per paper, with the seven paper fields as strings."""
    element = col("element")
    classes = JsonValue(element[_CLASS_KEY])
    cells = {name: element[key] for name, key in PAPER_FIELDS.items()}
    cells["class_list"] = coalesce(
        format_classes(classes.cast("array<string>")), classes.text()
    )
    return (
        decoded.select(
            "topic", "msg_offset", posexplode("elements").alias("index", "element")
        )
        .filter(_has_id(element))
        .select(
            "topic",
            regexp_replace("topic", f"^{TOPIC_PREFIX}", "").alias("batch"),
            "msg_offset",
            (col("index") + 1).alias("pos"),
            *[empty_to_null(cell).alias(name) for name, cell in cells.items()],
        )
    )


def get_dead_letter_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that have dead letters, in their storage schema."""
    return decoded.filter(size("letters") > 0).drop("elements")


def dead_letters(dead_letter_messages: DataFrame) -> DataFrame:
    """Explode `get_dead_letter_messages` into one row per dead letter, with reason and payload."""
    return dead_letter_messages.select(
        "topic", "msg_offset", inline("letters"), "payload"
    )


def parse_papers(messages: DataFrame) -> DataFrame:
    """Parse `messages` into typed papers, each with its `batch`, `msg_offset` and `pos`."""
    return cast_cells(extract_paper_cells(decode(messages)))


def get_latest_papers(messages: DataFrame) -> DataFrame:
    """Return the most recently received version of each paper, per batch and id."""
    papers = parse_papers(messages).select(
        *PAPER_KEY, *PAPER_VALUES, "msg_offset", "pos"
    )
    return deduplicate_by_key(papers, PAPER_KEY, ["msg_offset", "pos"]).drop(
        "msg_offset", "pos"
    )


def with_paper_count(messages: DataFrame) -> DataFrame:
    """Add `paper_count` to every message, including those that cannot be parsed."""
    paper_count = list_size(F.filter(_payload_elements(), _has_id))
    return (
        _parse_payloads(messages)
        .withColumn("paper_count", paper_count)
        .drop("document")
    )
