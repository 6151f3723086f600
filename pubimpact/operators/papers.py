"""Parse and deduplicate raw text cells into one typed row per paper.

*Cells* are the seven paper fields as strings, as they appear in CSV files and messages. *Papers*
have typed values and an array of `classes`. A paper can be delivered many times, possibly with
different values. Each distinct set of values is a *version*. The most cited version is kept, so
results do not depend on replays or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    dense_rank,
    explode,
    inline,
    lit,
    quarter,
    struct,
    when,
    xxhash64,
    year,
)

from pubimpact.functions.cells import (
    parse_class_list,
    parse_classes,
    read_count,
    read_date,
    read_decimal,
    split_class_list,
)
from pubimpact.operators.relational import (
    bloom_filter_join,
    deduplicate_by_key,
    split_skewed_keys,
)
from pubimpact.schemas import PAPER_VALUES
from pubimpact.sources.folders import Scratch

PAPER_KEY = ("batch", "paper_id")

_CELL_PARSERS = {
    "public_date": read_date,
    "source_weight": read_decimal,
    "author_count": read_count,
    "citation_count": read_count,
    "ref_count": read_count,
}

# Deduplication keeps the version with the highest values in these columns, compared in order.
_VERSION_PRIORITY = (
    "citation_count",
    "ref_count",
    "author_count",
    "public_date",
    "source_weight",
    "class_list",
)

# Aliases that distinguish incoming value columns from the stored ones after a join.
_SENT_ALIASES = {name: f"sent_{name}" for name in PAPER_VALUES}


def _parse_values(cells: DataFrame, class_list: Column) -> DataFrame:
    typed_cols = {name: parser(col(name)) for name, parser in _CELL_PARSERS.items()}
    return cells.withColumns({**typed_cols, "class_list": class_list})


def cast_cells(cells: DataFrame) -> DataFrame:
    """Cast the text cells to typed values and replace `class_list` with the `classes` array."""
    typed = _parse_values(cells, parse_classes(col("class_list")))
    return typed.withColumnRenamed("class_list", "classes")


def _parse_versions(cells: DataFrame) -> DataFrame:
    # Keep the classes as a string until after deduplication: arrays cost more to sort and shuffle.
    return _parse_values(cells, parse_class_list(col("class_list")))


def _select_best_version(
    df: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    deduplicated = deduplicate_by_key(df, keys, _VERSION_PRIORITY, **aggregations)
    with_classes = deduplicated.withColumn(
        "class_list", split_class_list(col("class_list"))
    )
    return with_classes.withColumnRenamed("class_list", "classes")


def deduplicate_papers(
    cells: DataFrame, scope: Sequence[str] = ("batch",)
) -> DataFrame:
    """Return one typed row per paper id within `scope`, keeping the most cited version."""
    return _select_best_version(_parse_versions(cells), [*scope, "paper_id"])


def count_versions(cells: DataFrame) -> DataFrame:
    """Deduplicate per batch like `deduplicate_papers`, adding `copies` and `versions` counts.

    `cells` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    parsed = _parse_versions(cells).select(*PAPER_KEY, *_CELL_PARSERS, "class_list")
    unskewed, skewed = split_skewed_keys(parsed, PAPER_KEY)
    return _count_unskewed_versions(unskewed).unionByName(
        _count_skewed_versions(skewed)
    )


def _count_unskewed_versions(df: DataFrame) -> DataFrame:
    """Count versions with one shuffle by paper and one sort, reused by `_select_best_version`."""
    partition_cols = [xxhash64(*PAPER_KEY), *PAPER_KEY]
    version_rank = dense_rank().over(
        Window.partitionBy(*partition_cols).orderBy(*_VERSION_PRIORITY)
    )
    # Adding 0.0 normalizes a weight of -0.0 to 0.0, matching the behaviour of groupBy.
    df = df.withColumn("source_weight", col("source_weight") + 0.0)
    ranked = (
        df.repartition(*PAPER_KEY)
        .sortWithinPartitions(*partition_cols, *_VERSION_PRIORITY)
        .withColumn("versions", version_rank)
    )
    return _select_best_version(
        ranked, PAPER_KEY, copies=count("*"), versions=F.max("versions")
    )


def _count_skewed_versions(df: DataFrame) -> DataFrame:
    """Aggregate by version, then by paper, so that no task receives all the rows of a hot key."""
    versions = df.groupBy(df.columns).count()
    return _select_best_version(
        versions, PAPER_KEY, copies=F.sum("count"), versions=count("*")
    ).drop("count")


def best_versions(papers: DataFrame, scope: Sequence[str] = ("batch",)) -> DataFrame:
    """Deduplicate already typed papers in the same way as `deduplicate_papers`."""
    with_class_list = papers.withColumn("class_list", array_join("classes", ","))
    return deduplicate_by_key(
        with_class_list, [*scope, "paper_id"], [*_VERSION_PRIORITY, "classes"]
    ).drop("class_list")


def with_period(papers: DataFrame) -> DataFrame:
    """Add the `pub_year` and `pub_quarter` of each paper's date."""
    return papers.withColumns(
        {"pub_year": year("public_date"), "pub_quarter": quarter("public_date")}
    )


def explode_distinct_classes(papers: DataFrame) -> DataFrame:
    """Return one row per paper and distinct `class_code`."""
    return papers.withColumn("class_code", explode(array_distinct("classes"))).drop(
        "classes"
    )


def join_paper_updates(
    stored: DataFrame, incoming: DataFrame, keep_in: Scratch | None = None
) -> DataFrame:
    """Full outer join the stored and incoming papers, keeping the values of both sides.

    `is_stored` is null for a new paper, and `is_sent` is null for one with no incoming row. Pass
    `keep_in` if the result is used more than once, so that the join runs only once.
    """
    updates = incoming.withColumnsRenamed(_SENT_ALIASES).withColumn(
        "is_sent", lit(True)
    )
    stored = stored.withColumn("is_stored", lit(True))
    return bloom_filter_join(stored, updates, PAPER_KEY, "full", keep_in=keep_in)


def merged_value(name: str) -> Column:
    """Pick a `join_paper_updates` value: the incoming one if sent, even null, else the stored."""
    return when(col("is_sent"), col(_SENT_ALIASES[name])).otherwise(col(name))


def get_merged_papers(joined: DataFrame) -> DataFrame:
    """Return the papers from `join_paper_updates` with the upsert applied."""
    merged = joined.withColumns({name: merged_value(name) for name in PAPER_VALUES})
    return merged.drop(*_SENT_ALIASES.values())


def get_changed_papers(joined: DataFrame) -> DataFrame:
    """Return the new or changed incoming papers, with `outcome` 'inserted' or 'updated'."""
    is_new = col("is_stored").isNull()
    has_changed = ~struct(*PAPER_VALUES).eqNullSafe(struct(*_SENT_ALIASES.values()))
    changed = get_merged_papers(joined.filter(col("is_sent") & (is_new | has_changed)))
    outcome = when(is_new, "inserted").otherwise("updated")
    return changed.select(*PAPER_KEY, *PAPER_VALUES, outcome.alias("outcome"))


def audit_cells(cells: DataFrame) -> DataFrame:
    """Count blank and unparseable cells per batch and field, with the most common invalid text."""

    def validate_field(name: str) -> Column:
        # Valid cells carry no id or text, so partial aggregation collapses them before the shuffle.
        is_invalid = _CELL_PARSERS[name](col(name)).isNull()
        error = when(is_invalid, struct("paper_id", col(name).alias("text")))
        return struct(lit(name).alias("field_name"), error.alias("fault"))

    group_keys = ["batch", "field_name"]
    cell_counts = (
        cells.select(
            "batch", inline(array(*[validate_field(name) for name in _CELL_PARSERS]))
        )
        .groupBy(
            *group_keys,
            col("fault").isNotNull().alias("faulty"),
            "fault.paper_id",
            "fault.text",
        )
        .agg(count("*").alias("cells"))
    )
    # One pass yields per-text rows for the cell counts and per-paper rows for the distinct ids.
    # `faulty` is null in the per-paper rows, and `paper_id` is null in the per-text rows.
    by_text_and_by_paper = cell_counts.groupingSets(
        [[*group_keys, "faulty", "text"], [*group_keys, "paper_id"]],
        *group_keys,
        "faulty",
        "text",
        "paper_id",
    ).agg(F.sum("cells").alias("cells"))

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("cells")).otherwise(0))

    is_unparseable = col("text").isNotNull()
    most_common_text = F.min(when(is_unparseable, struct(-col("cells"), "text")))[
        "text"
    ]
    return by_text_and_by_paper.groupBy(*group_keys).agg(
        count_cells_where(col("faulty").isNotNull()).alias("row_count"),
        count_cells_where(col("faulty") & ~is_unparseable).alias("blank_count"),
        count_cells_where(is_unparseable).alias("unreadable_count"),
        count("paper_id").alias("affected_papers"),
        most_common_text.alias("commonest_unreadable"),
    )
