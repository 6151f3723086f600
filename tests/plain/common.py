"""Parsing and grouping helpers for the reference implementations, favoring clarity over speed."""

import datetime
import json
import re
import unicodedata
from collections import defaultdict

INVALID = object()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def drop_nulls(values):
    return [value for value in values if value is not None]


def total(values):
    values = drop_nulls(values)
    return sum(values) if values else None


def safe_divide(numerator, denominator):
    return numerator / denominator if numerator is not None and denominator else None


def count(text):
    if text is not None and re.fullmatch(" *[0-9]+ *", text) and int(text) < 2**31:
        return int(text)
    return None


def _parse_date(pattern, text):
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        return match and datetime.date(*(int(match[part]) for part in "ymd"))
    except ValueError:
        return None


def date(text):
    return _parse_date(r"(?P<d>\d\d?)/(?P<m>\d\d?)/(?P<y>\d{4})", text)


def parse_iso_date(text):
    return _parse_date(r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)", text)


def load_json(text):
    """Parse JSON, keeping numbers as their original strings. Return INVALID if parsing fails."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return INVALID


def at(value, path, default=None):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return default if value is None else value


def each(value, path):
    value = at(value, path)
    return drop_nulls(value if isinstance(value, list) else [value])


def title_key(title):
    return "".join(
        c for c in (title or "").lower() if unicodedata.category(c)[0] in "LN"
    )
