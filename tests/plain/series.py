"""Plain-Python reference implementations of the time series trend queries."""

from itertools import accumulate

from tests.plain.common import group_by, safe_divide, total

QUARTERS = [(year, quarter) for year in range(2018, 2024) for quarter in (1, 2, 3, 4)]


def feed(tables, *names):
    columns = ("class_code", "pub_year", "pub_quarter", "total_score", "paper_count")
    return [
        tuple(r[c] for c in columns)
        for r in tables["series_rows"]
        if r["feed"] in names
    ]


def sum_by_quarter(rows):
    groups = group_by((row for row in rows if None not in row[:3]), lambda row: row[:3])
    return {
        key: (total(r[3] for r in group), total(r[4] for r in group))
        for key, group in groups.items()
    }


def accumulate_quarterly_scores(quarters):
    running_totals, rows = {}, []
    for (code, year, quarter), (score, paper_count) in sorted(quarters.items()):
        running_totals[code] = running_totals.get(code, 0.0) + (score or 0.0)
        cumulative = None if score is None else running_totals[code]
        rows.append(
            (code, year, quarter, f"{year}.{quarter}", score, paper_count, cumulative)
        )
    return rows


def forward_fill(rows):
    quarters, dense = sum_by_quarter(rows), {}
    for code in {key[0] for key in quarters}:
        last_score = None
        for period in QUARTERS:
            score, paper_count = quarters.get((code, *period), (None, None))
            last_score = last_score if score is None else score
            dense[code, *period] = (last_score, paper_count)
    return dense


def sum_by_year(*quarterly_series):
    groups = group_by(
        (item for series in quarterly_series for item in series.items()),
        lambda item: item[0][:2],
    )
    return sorted(
        (*key, sum(v[0] or 0.0 for _, v in items)) for key, items in groups.items()
    )


def accumulate_yearly_scores(years):
    return [
        (*row, running_total)
        for rows in group_by(years, lambda row: row[0]).values()
        for row, running_total in zip(rows, accumulate(row[2] for row in rows))
    ]


def cumulative_quarterly(tables):
    return [
        (*row, row[1] * 10 + row[2])
        for row in accumulate_quarterly_scores(sum_by_quarter(feed(tables, "new")))
    ]


def filled_series(tables):
    return accumulate_quarterly_scores(forward_fill(feed(tables, "existing")))


def merge_series(tables):
    groups = group_by(
        filled_series(tables) + cumulative_quarterly(tables), lambda row: row[:4]
    )
    return [
        (*key, *(sum(r[i] or 0 for r in group) for i in (4, 5, 6)))
        for key, group in groups.items()
    ]


merge_stored_series = merge_series


def merge_series_running_total(tables):
    return accumulate_quarterly_scores(
        {row[:3]: row[4:6] for row in merge_series(tables)}
    )


def trend_report(tables):
    return sum_by_year(
        forward_fill(feed(tables, "existing")), sum_by_quarter(feed(tables, "new"))
    )


def cumulative_yearly(tables):
    return accumulate_yearly_scores(sum_by_year(sum_by_quarter(feed(tables, "new"))))


def series_preview(tables):
    return [
        (n, row[0], *row[3:7])
        for n, row in enumerate(cumulative_quarterly(tables)[:10], 1)
    ]


def combined_series_zero_filled(tables):
    quarters = sum_by_quarter(
        row for row in feed(tables, "existing", "new") if row[1:3] in QUARTERS
    )
    dense = {
        (code, *period): tuple(
            value or 0 for value in quarters.get((code, *period), (0, 0))
        )
        for code in {key[0] for key in quarters}
        for period in QUARTERS
    }
    return [row[:3] + row[4:] for row in accumulate_quarterly_scores(dense)]


def leading_classes(tables):
    quarters = group_by(combined_series_zero_filled(tables), lambda row: row[1:3])
    rows, previous_ranks = [], {}
    for period in sorted(quarters):
        ranked = sorted((-round(row[5], 4), row[0]) for row in quarters[period])
        for rank, (neg_score, code) in enumerate(ranked[:10], 1):
            rows.append((*period, rank, code, -neg_score, previous_ranks.get(code)))
        previous_ranks = {code: rank for rank, (_, code) in enumerate(ranked, 1)}
    return rows


def class_yearly_growth(tables):
    scores = {row[:2]: row[2] for row in trend_report(tables)}
    rows = []
    for (code, year), score in scores.items():
        year_total = sum(value for key, value in scores.items() if key[1] == year)
        previous_score = scores.get((code, year - 1))
        rows.append(
            (
                code,
                year,
                score,
                safe_divide(score, year_total),
                previous_score,
                safe_divide(score, previous_score),
            )
        )
    return rows
