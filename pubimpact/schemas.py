"""Schemas of the input tables and of the common paper record that all sources are mapped to."""

TABLE_SCHEMAS = {
    "paper_rows": (
        "paper_id string, batch string, public_date string, source_weight string, "
        "author_count string, citation_count string, ref_count string, class_list string"
    ),
    "paper_messages": "topic string, msg_offset bigint, sent_at timestamp_ntz, payload string",
    "series_rows": (
        "feed string, class_code string, pub_year int, pub_quarter int, "
        "total_score double, paper_count bigint"
    ),
    "record_files": (
        "file_path string, batch_year int, modified_at timestamp_ntz, file_bytes binary"
    ),
    "record_archives": "archive_name string, batch_year int, zip_bytes binary",
    "citation_lookups": (
        "lookup_id bigint, doi string, fetched_at timestamp_ntz, http_status int, "
        "response_body string"
    ),
    "citedby_pages": "url string, fetched_at timestamp_ntz, html string",
    "search_pages": (
        "page_id bigint, subject string, search_year int, url string, "
        "fetched_at timestamp_ntz, html string"
    ),
    "article_pages": (
        "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
    ),
    "listing_files": "file_path string, file_text string",
    "subject_classes": "subject string, class_code string, planned boolean",
}

# Maps each paper column to the name used as its CSV header and JSON key.
PAPER_FIELDS = {
    "paper_id": "id",
    "public_date": "publicDate",
    "source_weight": "source",
    "author_count": "coAuthorship",
    "citation_count": "citationCount",
    "ref_count": "refCount",
    "class_list": "Class",
}

# The columns of a typed paper, excluding its id.
PAPER_VALUES = (
    "public_date",
    "source_weight",
    "author_count",
    "citation_count",
    "ref_count",
    "classes",
)

# Score weights by paper source.
INDEX_WEIGHT = 1
SITE_WEIGHT = 1.5

# The index provides one batch per year; all site articles form one additional batch.
COVERED_YEARS = range(2018, 2024)
ARTICLE_BATCH = "articles"
TOPIC_PREFIX = "papers-"

# Fallback class for papers whose subject has no class mapping.
UNKNOWN_CLASS = "UNKNOWN"

# The `http_status` of a successful fetch or lookup.
HTTP_OK = 200
