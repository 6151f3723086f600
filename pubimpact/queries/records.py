"""Jobs and tables for the index branch: archives, record files and citation counts.

A *record* is a file containing the index's JSON envelope. It is *accepted* if it also has the
fields required for a paper. The profiles and section tables include all records, even rejected
ones and duplicates, identified by `file_path`. In those tables, missing strings are "" and `pos`
is 1-based.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pubimpact.functions import record_fields as fields
from pubimpact.functions import record_sections as sections
from pubimpact.operators import archives, citations, record_tables, records
from pubimpact.operators.record_tables import element_table, section_table
from pubimpact.plans import index
from pubimpact.sources.csv_files import BATCH_YEAR, read_batch_reports
from pubimpact.sources.tables import read_table
from pubimpact.sources.topics import FileTopicTransport
from pubimpact.workspace import Workspace


def _read_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_files")


def _read_citation_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "citation_lookups")


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_all_records(_read_record_files(spark, data_dir))


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archives and list each member's size and checksum, plus any unreadable archives.

    Members are stored unmodified by batch year, skipping directories and junk files. A corrupt
    archive yields no members, so a partial delivery is never mistaken for a complete one.
    """
    archives_df = read_table(spark, data_dir, "record_archives")
    return archives.build_inventory(
        index.unpack_deliveries(archives_df, Workspace.temporary(spark))
    )


def decode_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's encoding, decoded text length and checksum, and whether it is a record.

    Input files mix UTF-8, UTF-16 and Latin-1. The decoded text is stored in one table by year.
    """
    return index.write_texts(
        _read_record_files(spark, data_dir), Workspace.temporary(spark)
    ).drop("text")


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the files that fail validation and return each with its first failed check.

    The raw bytes are stored so that the files can be inspected and redelivered.
    """
    validated_df = records.check_files(_read_record_files(spark, data_dir))
    return index.quarantine(validated_df, Workspace.temporary(spark)).drop("file_bytes")


def latest_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest citation count per DOI, with its numbers of lookups and failures.

    The latest successful lookup is used even if an earlier count was higher. Failed lookups never
    overwrite a count.
    """
    return index.snapshot_citations(
        _read_citation_lookups(spark, data_dir), Workspace.temporary(spark)
    )


def citation_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each DOI's citation count history, with validity dates and the change in count.

    This supports point-in-time queries and shows where the service corrected a count downward.
    """
    return citations.build_count_history(_read_citation_lookups(spark, data_dir))


def citedby_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's citation count from the stored cited-by page it links to.

    The count is the first number in the page heading, 0 if the heading has no number, or null if
    the page is missing.
    """
    url_col = fields.link_href(citations.CITED_BY).alias("url")
    counts_df = citations.with_page_citations(
        _load_records(spark, data_dir).select("file_path", url_col),
        read_table(spark, data_dir, "citedby_pages"),
    )
    return counts_df.select("file_path", "url", "page_citations")


def papers_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each accepted record to a typed paper, looking up its citation count by DOI.

    Author and reference counts are the record's declared totals, not the lengths of its lists.
    Papers whose lookup failed are kept with a null citation count.
    """
    counts_df = citations.get_latest_counts(_read_citation_lookups(spark, data_dir))
    return records.record_papers(
        records.check_files(_read_record_files(spark, data_dir)), counts_df
    )


def publish_record_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each accepted record as a JSON message and return its topic and payload.

    Dates and declared counts are passed through unchanged; the consumer parses them.
    """
    workspace = Workspace.temporary(spark)
    transport = FileTopicTransport(workspace.topics)
    index.publish_records(
        _read_record_files(spark, data_dir),
        _read_citation_lookups(spark, data_dir),
        transport,
        workspace,
    )
    return transport.read(spark).select(
        col("msg_key").alias("file_path"), "topic", "payload"
    )


def records_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the impact report for each batch year from its archives and unpacked files.

    This runs the index branch without the intermediate topics. Scores are normalized within a
    record's batch year, which may differ from its publication year.
    """
    workspace = Workspace.temporary(spark)
    archives_df = read_table(spark, data_dir, "record_archives")
    index.report_records(
        archives_df,
        _read_record_files(spark, data_dir),
        _read_citation_lookups(spark, data_dir),
        workspace,
    )
    return read_batch_reports(spark, workspace.record_reports, BATCH_YEAR)


def normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record as one nested, fully typed row containing all of its sections."""
    pages_df = read_table(spark, data_dir, "citedby_pages")
    return record_tables.normalize(_load_records(spark, data_dir), pages_df)


def profile_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which sections appear in each year's records and how often they are null.

    Keys are discovered from the data, so schema drift shows up here first.
    """
    return record_tables.build_section_profile(_load_records(spark, data_dir))


def profile_field_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each repeated field is missing, null, a single value or an array.

    The index serializes one-element lists as single values, which a fixed-schema reader would lose.
    """
    return record_tables.build_shape_profile(_load_records(spark, data_dir))


def affiliation_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's institutions, grouped by country and city."""
    return record_tables.build_places_table(_load_records(spark, data_dir))


def affiliation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the affiliations, universities, countries and cities in each record.

    Universities are distinct institution names containing "University". Missing countries and
    cities each count as a single unknown value.
    """
    return record_tables.build_institution_counts_table(_load_records(spark, data_dir))


def record_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's authors, with the affiliation of their author group.

    An author who belongs to two groups has two rows.
    """
    return element_table(_load_records(spark, data_dir), sections.authors())


def record_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's classification schemes and their values."""
    return element_table(_load_records(spark, data_dir), sections.classifications())


def record_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's correspondence contacts and their organizations."""
    return element_table(_load_records(spark, data_dir), sections.correspondence())


def record_source_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's title, abstract, source details and creation history."""
    return section_table(_load_records(spark, data_dir), sections.source_info())


def record_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's bibliography, one row per cited work.

    Each row includes the record's declared reference count, which may differ from the number listed.
    """
    return element_table(_load_records(spark, data_dir), sections.references())


def record_coredata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's nine core metadata fields."""
    return section_table(_load_records(spark, data_dir), sections.coredata())


def record_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creators listed in each record's core data."""
    return element_table(_load_records(spark, data_dir), sections.creators())


def record_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's links and their relation types."""
    return element_table(_load_records(spark, data_dir), sections.links())


def record_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's author keywords."""
    return element_table(_load_records(spark, data_dir), sections.keywords())


def record_subject_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's subject areas, with name, code and abbreviation."""
    return element_table(_load_records(spark, data_dir), sections.subject_areas())
