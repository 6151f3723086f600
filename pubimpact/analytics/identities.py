"""Author name disambiguation: match author entries to known authors when names are ambiguous."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    create_map,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    struct,
    transform,
)

from pubimpact.functions import record_sections as sections
from pubimpact.functions.text import empty_to_null, title_key
from pubimpact.operators.parsing import with_pushdown_barrier
from pubimpact.operators.records import current_records
from pubimpact.sources.folders import materialize

# Weight of a match on each feature type between two entries with the same name key.
_FEATURE_WEIGHTS = {"institution": 3.0, "department": 2.0, "coauthor": 1.5, "name": 0.5}

# Co-author positions to use on either side, which avoids a quadratic blowup on long author lists.
_NEIGHBOURS = 4


def name_key(name: Column) -> Column:
    """Normalize a name to its surname and first initial, or null if it has no letters.

    Handles formats such as `Vek A.B.`, `Vek, Ana` and `VEK A`.
    """
    return title_key(regexp_replace(name, r"(?U)(?<=\S)\s+(\S)\S*\s*\z", "$1"))


def resolve_author_entries(files: DataFrame, known_before: int) -> DataFrame:
    """Predict the author id of entries that have no id or are from batch `known_before` onward.

    A match feature pairs a name key with an institution, department or co-author. Each feature
    votes for its most frequent known author, weighted by that author's share of its occurrences.
    Name-only matching applies only to entries with no affiliation. An entry with no votes is
    treated as a new author.
    """
    records = current_records(files, authors=sections.authors())
    name_keys = transform("authors.indexed_name", name_key)
    index = col("index")
    neighbour_names = F.slice(
        "names", greatest(index - _NEIGHBOURS, lit(0)) + 1, 2 * _NEIGHBOURS + 1
    )
    auid = empty_to_null(col("author.auid"))
    entries = materialize(
        with_pushdown_barrier(records, "names", name_keys)
        .select("*", posexplode("authors").alias("index", "author"))
        .select(
            "file_path",
            (index + 1).alias("pos"),
            auid.alias("auid"),
            (auid.isNotNull() & (col("batch_year") < known_before)).alias("known"),
            col("names")[index].alias("name"),
            empty_to_null(col("author.affiliation_id")).alias("institution"),
            empty_to_null(col("author.dpt_id")).alias("department"),
            neighbour_names.alias("neighbours"),
        )
    )
    feature_keys = ["name", "kind", "value"]
    entry_keys = ["file_path", "pos"]
    weight_map = create_map(
        *[lit(part) for item in _FEATURE_WEIGHTS.items() for part in item]
    )
    feature_counts = (
        _extract_match_features(entries.filter("known"))
        .groupBy(*feature_keys, "auid")
        .count()
    )
    votes = feature_counts.groupBy(feature_keys).agg(
        F.max(struct("count", "auid"))["auid"].alias("candidate"),
        (weight_map[col("kind")] * F.max("count") / F.sum("count")).alias("vote"),
    )
    unresolved = entries.filter(~col("known"))
    is_unaffiliated = isnull("institution") & isnull("department")
    predictions = (
        _extract_match_features(unresolved)
        .filter((col("kind") != "name") | is_unaffiliated)
        .join(materialize(votes), feature_keys)
        .groupBy(*entry_keys, "candidate")
        .agg(F.round(F.sum("vote"), 9).alias("votes"))
        .groupBy(entry_keys)
        .agg(F.max(struct("votes", "candidate"))["candidate"].alias("predicted_auid"))
    )
    return unresolved.select(*entry_keys, col("auid").alias("actual_auid")).join(
        predictions, entry_keys, "left"
    )


def _extract_match_features(entries: DataFrame) -> DataFrame:
    def build_feature(kind: str, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), value.alias("value"))

    author_features = array(
        *[
            build_feature(kind, col(kind))
            for kind in ("institution", "department", "name")
        ]
    )
    coauthors = array_except("neighbours", array("name"))
    features = concat(
        author_features,
        transform(coauthors, lambda name: build_feature("coauthor", name)),
    )
    return entries.select("*", inline(features)).dropna(subset=["name", "value"])
