"""Profile, network, record linkage, audit and text model queries over records and articles.

Unless stated otherwise, each query uses the latest version of every index record, whether or not
the record passes paper validation. Authors are identified by author id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubimpact.analytics import (
    audits,
    citation_flows,
    identities,
    linkage,
    networks,
    profiles,
    text_models,
    works,
)
from pubimpact.operators import articles
from pubimpact.operators.citations import get_latest_counts
from pubimpact.schemas import COVERED_YEARS
from pubimpact.sources.folders import materialize
from pubimpact.sources.tables import read_table


def _read_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_files")


def _read_latest_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_counts(read_table(spark, data_dir, "citation_lookups"))


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paper count, fractional credit, citations and h-index per author.

    Fractional credit splits a paper among its authors, so that members of very large teams do not
    dominate the ranking. Unknown citation counts are treated as zero.
    """
    return profiles.build_author_profiles(
        _read_record_files(spark, data_dir),
        _read_latest_citation_counts(spark, data_dir),
    )


def institution_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores per institution and publication year, with full and fractional credit.

    Only accepted records are scored. Full credit measures participation, while fractional credit
    splits each score among the paper's institutions and is therefore additive.
    """
    return profiles.compute_institution_totals(
        _read_record_files(spark, data_dir),
        _read_latest_citation_counts(spark, data_dir),
    )


def journal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paper count and mean and median citations per journal and publication year.

    Papers with unknown citations are included in the count but excluded from the mean and median.
    """
    return profiles.compute_journal_totals(
        _read_record_files(spark, data_dir),
        _read_latest_citation_counts(spark, data_dir),
    )


def journal_impact_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-year impact factor per journal and year from citations within the corpus.

    Lookup counts grow with a paper's age. In-corpus citations are dated, so years are comparable.
    """
    return citation_flows.compute_impact_factors(_read_record_files(spark, data_dir))


def class_citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations between records, grouped by citing and cited main class."""
    return citation_flows.compute_class_citation_flows(
        _read_record_files(spark, data_dir)
    )


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly and cumulative paper counts per author keyword.

    Case and whitespace are normalized. The yearly share distinguishes a trending subject from
    overall corpus growth.
    """
    return profiles.compute_keyword_usage(_read_record_files(spark, data_dir))


def reference_age_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reference age statistics per class and publication year.

    A high share of works up to five years old indicates a fast-moving field. References with no
    year, or a year later than the citing paper's, are excluded.
    """
    return profiles.compute_reference_ages(_read_record_files(spark, data_dir))


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint paper count and normalized collaboration strength per country pair.

    `strength` is the joint paper count divided by the geometric mean of both countries' output.
    """
    return profiles.compute_country_collaborations(_read_record_files(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct author count for each class, per batch year and overall.

    The row with a null year holds the distinct count across all years. The standard error is
    below 1%.
    """
    return profiles.estimate_distinct_authors(_read_record_files(spark, data_dir))


def approx_top_cited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journals that receive at least 0.5% of all references, with their counts."""
    return profiles.get_most_cited_sources(_read_record_files(spark, data_dir))


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author pairs with at least two joint records, and the year range of those records.

    A record with n authors adds 1 / (n - 1) to a pair's `tie_weight`, which favors small teams.
    """
    return networks.find_frequent_coauthors(
        networks.get_record_authors(_read_record_files(spark, data_dir))
    )


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's connected component in the co-authorship graph, and its size."""
    return networks.find_author_components(
        networks.get_record_authors(_read_record_files(spark, data_dir))
    )


def coauthor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's community in the co-authorship graph, and its size.

    A few very large teams connect almost all authors. Communities are the clusters within that
    graph whose members collaborate far more often than expected by chance.
    """
    return networks.detect_author_communities(
        networks.get_record_authors(_read_record_files(spark, data_dir))
    )


def cocited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of works co-cited by at least three records, which suggests related content.

    Works are keyed by the alphanumeric characters of their title, so formatting variants match.
    """
    return networks.count_cocitations(_read_record_files(spark, data_dir))


def related_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related records for each record, ranked by shared cited works.

    Ties are broken by shorter bibliography, where the overlap is more significant, then lower id.
    """
    return networks.recommend_related_records(_read_record_files(spark, data_dir))


def cited_works_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of works cited by records, with citing record and article counts.

    Works are keyed by title key and year. References without those fields, and all site
    references, are free text and are matched to the work they contain. `recovered_records` counts
    the records that cite a work only through such a match.
    """
    references = articles.references(read_table(spark, data_dir, "article_pages"))
    return materialize(
        works.build_work_catalog(_read_record_files(spark, data_dir), references)
    )


def identify_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve entries with no id, or from the last covered year onward, to known authors.

    Authors with the same name are disambiguated by affiliation and co-authors; null means a new
    author. An entry's own id is not used for matching and is returned only for evaluation.
    """
    return identities.resolve_author_entries(
        _read_record_files(spark, data_dir), known_before=COVERED_YEARS[-1]
    )


def article_citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every article and citing work in the site's citation graph.

    A citation has more weight if the citing work is itself highly cited and has few references.
    """
    return networks.compute_article_pagerank(
        read_table(spark, data_dir, "article_pages")
    )


def resolve_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the in-corpus citation graph, with self-citations flagged.

    A reference is linked only if its title and year match exactly one record.
    """
    return linkage.build_citation_edges(_read_record_files(spark, data_dir))


def match_articles_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that are also in the index, which a combined trend would double-count.

    Titles must match, ignoring case, whitespace and punctuation. Years may differ by one, since a
    paper often appears online before its issue.
    """
    details = articles.extract_details(read_table(spark, data_dir, "article_pages"))
    return linkage.article_matches(details, _read_record_files(spark, data_dir))


def reconcile_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and by how much, the lookup service and the cited-by pages disagree."""
    pages = read_table(spark, data_dir, "citedby_pages")
    return audits.compare_citation_counts(
        _read_record_files(spark, data_dir),
        _read_latest_citation_counts(spark, data_dir),
        pages,
    )


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per batch year, why input files are excluded from the quarterly class scores.

    All non-junk files are counted, so the shares show how much of a year its report covers.
    """
    return audits.compute_file_outcomes(
        _read_record_files(spark, data_dir),
        _read_latest_citation_counts(spark, data_dir),
    )


def declared_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared author and reference counts with the listed entries, per batch year.

    Scores use the declared counts, so one inflated maximum lowers the scores of an entire batch.
    """
    return audits.audit_declared_counts(_read_record_files(spark, data_dir))


def predict_subject_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for unclassified records and for those from the last covered year onward.

    The model is trained on the text of all earlier records. A record's actual class, if any, is
    returned alongside the prediction for evaluation.
    """
    return text_models.suggest_classes(
        _read_record_files(spark, data_dir), learn_before=COVERED_YEARS[-1]
    )


def abstract_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit topics to titles and abstracts, and return each topic's quarterly paper count and score.

    Topics are more granular than subject classes, and each is described by its top terms. Every
    accepted record is assigned to exactly one topic.
    """
    return text_models.compute_topic_impact(
        _read_record_files(spark, data_dir),
        _read_latest_citation_counts(spark, data_dir),
    )
