"""Estimator and model tests: accuracy on held-out data and absence of data leakage."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat_ws, get, lit, lower, regexp_extract_all

from pubimpact.analytics import forecasts, identities, networks, profiles, text_models
from pubimpact.functions import record_fields as fields
from pubimpact.operators.papers import cast_cells
from pubimpact.operators.records import current_records
from pubimpact.queries.catalog import get_all_queries
from pubimpact.sources.folders import materialize
from pubimpact.sources.tables import read_table
from tests import samples
from tests.plain import papers, records, series, studies
from tests.plain.common import group_by, drop_nulls
from tests.support import assert_rows_equal, make_input_df, load_tables

QUERIES = get_all_queries()
SMALL_DATASETS = ["odd", "empty"]


@pytest.mark.parametrize("tables", [*SMALL_DATASETS, "sf0.01"])
def test_forecasts_beat_last_value_baseline(spark, data_dirs, tables):
    quarterly_totals = series.sum_by_quarter(
        series.feed(load_tables(data_dirs[tables]), "new")
    )
    history = studies.collect(
        (key[0], score)
        for key, (score, _) in sorted(quarterly_totals.items())
        if key[1] < 2023 and score is not None
    )
    rows = QUERIES["forecast_class_scores"](spark, data_dirs[tables]).collect()
    expected = [
        (code, quarter, quarterly_totals.get((code, 2023, quarter), [None])[0])
        for code, scores in history.items()
        if len(scores) >= 8
        for quarter in (1, 2, 3, 4)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast_score < math.inf for row in rows)
    eval_rows = [row for row in rows if row.actual_score is not None]
    forecast_error = sum(
        abs(row.actual_score - row.forecast_score) for row in eval_rows
    )
    baseline_error = sum(
        abs(row.actual_score - history[row.class_code][-1]) for row in eval_rows
    )
    assert forecast_error <= 0.9 * baseline_error


def test_forecasts_ignore_data_from_forecast_year_onward(spark):
    past_rows = [
        ("new", "A", 2020 + n // 4, 1 + n % 4, 3.0 + n % 4, 1) for n in range(12)
    ]
    future_rows = [("new", "A", 2023, 1, 900.0, 1), ("new", "A", 2024, 2, 900.0, 1)]
    past_only_df, with_future_df = (
        forecasts.forecast_year(make_input_df(spark, "series_rows", rows)).drop(
            "actual_score"
        )
        for rows in (past_rows, past_rows + future_rows)
    )
    assert_rows_equal(with_future_df, past_only_df)
    assert_rows_equal(
        past_only_df,
        [("A", quarter, 2.0 + quarter) for quarter in (1, 2, 3, 4)],
        tolerance=0.25,
    )


@pytest.mark.parametrize("tables", [*SMALL_DATASETS, "sf0.01"])
def test_citation_predictions_explain_held_out_variance(spark, data_dirs, tables):
    rows = QUERIES["predict_citations"](spark, data_dirs[tables]).collect()
    deduped_papers = papers.kept(load_tables(data_dirs[tables]))
    target_papers = [
        p for p in deduped_papers if p.citations is None or p.id.endswith("0")
    ]
    assert_rows_equal(
        [row[:3] for row in rows], [(p.batch, p.id, p.citations) for p in target_papers]
    )
    assert all(0 <= row.predicted_citations < math.inf for row in rows)
    log_counts = [
        tuple(map(math.log1p, row[2:]))
        for row in rows
        if row.citation_count is not None
    ]
    if tables not in SMALL_DATASETS:
        mse = statistics.mean(
            (actual - predicted) ** 2 for actual, predicted in log_counts
        )
        assert mse <= 0.8 * statistics.pvariance(actual for actual, _ in log_counts)


@pytest.mark.parametrize("learned", [0, 1, 30])
def test_held_out_counts_do_not_leak_into_citation_predictions(spark, learned):
    def predict(held_out_count):
        rows = [
            (str(n), "b", "1/1/2020", "1", "2", str(n), f"{n}0", "A")
            for n in range(learned)
        ]
        rows.append(("held", "b", None, None, None, held_out_count, "40", None))
        typed_df = cast_cells(make_input_df(spark, "paper_rows", rows))
        predictions_df = forecasts.estimate_citations(
            typed_df, col("paper_id") == "held"
        )
        return predictions_df.drop("citation_count")

    assert_rows_equal(predict("1"), predict("5000"))


@pytest.mark.parametrize("tables", [*SMALL_DATASETS, "sf0.1"])
def test_predicted_classes_match_held_out_labels(spark, data_dirs, tables):
    rows = QUERIES["predict_subject_class"](spark, data_dirs[tables]).collect()
    latest_records = records.get_latest_records(load_tables(data_dirs[tables]))
    target_records = [r for r in latest_records if r.year >= 2023 or not r.codes]
    assert_rows_equal(
        [row[:2] for row in rows], [(r.id, [*r.codes, None][0]) for r in target_records]
    )
    training_labels = {r.codes[0] for r in latest_records if r.codes and r.year < 2023}
    assert {row.predicted_class for row in rows} <= training_labels
    if tables not in SMALL_DATASETS:
        is_correct = [
            row.predicted_class == row.actual_class for row in rows if row.actual_class
        ]
        assert statistics.mean(is_correct) >= 0.6


def test_held_out_labels_do_not_leak_into_predicted_classes(spark):
    files = [
        samples.make_record_file(
            "2020/x/1", samples.record("heart valve", codes=["MEDI"])
        ),
        samples.make_record_file(
            "2020/x/2", samples.record("quark spin", codes=["PHYS"])
        ),
        samples.make_record_file("2023/x/3", samples.record("quark", codes=["ARTS"])),
        samples.make_record_file("2020/x/4", samples.record("heart", codes=[])),
    ]
    predictions_df = text_models.suggest_classes(
        make_input_df(spark, "record_files", files), learn_before=2023
    )
    assert_rows_equal(predictions_df, [("3", "ARTS", "PHYS"), ("4", None, "MEDI")])


@pytest.mark.parametrize("tables", [*SMALL_DATASETS, "sf0.01"])
def test_topic_totals_count_each_paper_and_score_once(spark, data_dirs, tables):
    input_tables = load_tables(data_dirs[tables])
    citation_counts = records.citations(input_tables)
    scored_papers = papers.compute_paper_scores(
        [
            r.paper(citation_counts)
            for r in records.get_latest_records(input_tables)
            if not r.reason()
        ]
    )
    expected = studies.collect(
        (papers.get_year_quarter(paper.date), score) for paper, score in scored_papers
    )
    rows = QUERIES["abstract_topics"](spark, data_dirs[tables]).collect()
    actual = [
        (
            *period,
            sum(r.paper_count for r in group),
            sum(r.total_score or 0.0 for r in group),
        )
        for period, group in group_by(
            rows, lambda row: (row.pub_year, row.pub_quarter)
        ).items()
    ]
    assert_rows_equal(
        actual,
        [
            (*period, len(scores), sum(drop_nulls(scores)))
            for period, scores in expected.items()
        ],
    )
    for topic_rows in group_by(
        (row for row in rows if row.pub_year), lambda row: row.topic_id
    ).values():
        final_score = max(row.cumulative_score for row in topic_rows)
        assert final_score == pytest.approx(
            sum(row.total_score or 0.0 for row in topic_rows)
        )


def test_topics_recover_synthetic_vocabularies(spark):
    rng = random.Random(1)
    texts = [
        (theme, ["the", "study", *rng.sample([f"{theme}{n}" for n in range(12)], 8)])
        for theme in ("sea", "sky", "ore")
        for _ in range(30)
    ]
    documents_df = spark.createDataFrame(
        [*texts, ("none", ["the"])], ["theme", "words"]
    )
    result_df = (
        text_models.with_topics(documents_df, topics=3)
        .select("theme", "top_terms")
        .distinct()
    )
    terms_by_theme = dict(result_df.collect())
    assert result_df.count() == 4 and terms_by_theme.pop("none") is None
    assert all(
        term.startswith(theme)
        for theme in terms_by_theme
        for term in terms_by_theme[theme].split()
    )


def test_rare_terms_get_own_topic_in_large_vocabulary(spark):
    common_docs = [("common", [f"w{word}" for word in range(45_000)])] * 5
    rare_docs = [("rare", ["isotope", "varve", "loess"])] * 4
    documents_df = spark.createDataFrame(common_docs + rare_docs, ["theme", "words"])
    result_df = text_models.with_topics(documents_df, topics=2).filter("theme = 'rare'")
    assert_rows_equal(result_df.select("top_terms"), [("isotope loess varve",)] * 4)


def test_topics_meet_subject_class_purity_threshold(spark, data_dirs):
    text = lower(concat_ws(" ", fields.TITLE.text(), fields.ABSTRACT.text()))
    documents_df = current_records(
        read_table(spark, data_dirs["sf0.1"], "record_files"),
        code=get(fields.subject_codes(), 0),
        words=regexp_extract_all(text, lit(r"\p{L}+"), 0),
    )
    result_df = text_models.with_topics(
        materialize(documents_df.select("code", "words").dropna())
    )
    codes_per_topic = studies.collect(
        result_df.select("topic_id", "code").collect()
    ).values()
    majority_class_count = sum(
        max(Counter(codes).values()) for codes in codes_per_topic
    )
    assert len(codes_per_topic) > 40 and majority_class_count >= 0.6 * sum(
        map(len, codes_per_topic)
    )


@pytest.mark.parametrize("tables", [*SMALL_DATASETS, "sf0.1"])
def test_approx_distinct_authors_is_within_five_percent(spark, data_dirs, tables):
    exact_counts = studies.distinct_authors(load_tables(data_dirs[tables]))
    rows = QUERIES["approx_distinct_authors"](spark, data_dirs[tables]).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, count) for key, (count, _) in exact_counts.items()],
    )
    for row in rows:
        assert row.distinct_authors == pytest.approx(
            exact_counts[row[:2]][1], rel=0.05, abs=2
        )


def test_approx_distinct_authors_stays_accurate_beyond_sketch_size(spark):
    author_lists = [
        map(str, range(start, start + 2000)) for start in range(0, 60_000, 1000)
    ]
    files = [
        samples.make_record_file(
            f"{2020 + n % 2}/x/{n}", samples.record(authors=authors)
        )
        for n, authors in enumerate(author_lists)
    ]
    rows = profiles.estimate_distinct_authors(
        make_input_df(spark, "record_files", files)
    ).collect()
    estimates_by_year = {row.batch_year: row.distinct_authors for row in rows}
    assert estimates_by_year == pytest.approx(
        {2020: 60_000, 2021: 60_000, None: 61_000}, rel=0.05
    )


@pytest.mark.parametrize("tables", [*SMALL_DATASETS, "sf0.1"])
def test_resolved_authors_match_held_out_ids(spark, data_dirs, tables):
    input_tables = load_tables(data_dirs[tables])
    year_by_path = {r.path: r.year for r in records.get_latest_records(input_tables)}
    entries = [
        (*e[:2], e[4] or None)
        for e in records.record_authors(input_tables)
        if e[0] in year_by_path
    ]
    known_ids = {auid for path, _, auid in entries if year_by_path[path] < 2023}
    rows = QUERIES["identify_authors"](spark, data_dirs[tables]).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [e for e in entries if not e[2] or year_by_path[e[0]] >= 2023],
    )
    assert {row.predicted_auid for row in rows} <= known_ids | {None}
    if tables not in SMALL_DATASETS:
        is_correct = [
            predicted == (actual if actual in known_ids else None)
            for _, _, actual, predicted in rows
            if actual
        ]
        assert statistics.mean(is_correct) >= 0.95


def test_same_name_authors_are_disambiguated_without_using_held_out_ids(spark):
    def make_entry(path, auid, name, affiliation_id):
        author = {"@auid": auid, "preferred-name": {"ce:indexed-name": name}}
        author_group = {"author": author, "affiliation": {"@afid": affiliation_id}}
        record = samples.record(
            changes={f"{samples.HEAD_PATH}.author-group": author_group}
        )
        return samples.make_record_file(path, record)

    files = [
        make_entry("2020/1", "a", "Vek A.", "1"),
        make_entry("2020/2", "b", "Vek A.", "2"),
    ]
    files += [
        make_entry("2023/3", "a", "VEK, Ana", "2"),
        make_entry("2023/4", "a", "Vek A.", "3"),
    ]
    result_df = identities.resolve_author_entries(
        make_input_df(spark, "record_files", files), known_before=2023
    )
    assert_rows_equal(result_df, [("2023/3", 1, "a", "b"), ("2023/4", 1, "a", None)])


def compute_modularity(author_lists, community_by_author):
    degrees, internal_weight = Counter(), 0.0
    for authors in (authors for authors in author_lists if len(authors) > 1):
        community_counts = Counter(community_by_author[author] for author in authors)
        internal_weight += sum(n * (n - 1) for n in community_counts.values()) / (
            len(authors) - 1
        )
        degrees += community_counts
    return internal_weight / degrees.total() - sum(
        (d / degrees.total()) ** 2 for d in degrees.values()
    )


@pytest.mark.parametrize("tables", [*SMALL_DATASETS, "sf0.1"])
def test_communities_partition_connected_components_with_high_modularity(
    spark, data_dirs, tables
):
    author_lists = [
        r.team for r in records.get_latest_records(load_tables(data_dirs[tables]))
    ]
    component_by_author = studies.find_connected_components(author_lists)
    rows = QUERIES["coauthor_communities"](spark, data_dirs[tables]).collect()
    assert sorted(row.auid for row in rows) == sorted(component_by_author)
    for (community_id, size), members in studies.collect(
        (row[1:], row.auid) for row in rows
    ).items():
        assert (community_id, size) == (min(members), len(members)) and set(
            members
        ) <= component_by_author[community_id]
    if tables not in SMALL_DATASETS:
        assert (
            compute_modularity(
                author_lists, {row.auid: row.community_id for row in rows}
            )
            > 0.85
        )


def test_one_large_author_list_does_not_merge_distinct_communities(spark):
    rng = random.Random(2)
    labs = [[f"{lab:02d}-{member}" for member in range(6)] for lab in range(12)]
    author_lists = [lab for lab in labs] + [
        rng.sample(lab, 3) for lab in labs for _ in range(10)
    ]
    author_lists += [[a[0], b[1]] for a, b in zip(labs, labs[1:])]
    author_lists.append([author for lab in labs for author in lab])
    rows = [(str(record_id), authors) for record_id, authors in enumerate(author_lists)]
    result_df = networks.detect_author_communities(
        spark.createDataFrame(rows, ["record_id", "authors"])
    )
    assert_rows_equal(
        result_df, [(author, lab[0], 6) for lab in labs for author in lab]
    )
