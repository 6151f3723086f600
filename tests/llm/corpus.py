"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string
from collections import Counter

import pyarrow as pa

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Valid input column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "row row_key key size copies node kept score ids doc variant spans words group end name "
    "quality count place col others component_id held_out statistics a.b"
).split()


def generate_text(seed, length, vocab_size=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def apply_random_edits(text, seed, num_edits):
    """Return `text` with random word substitutions, deletions and insertions."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(tokens)


def words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-2, "One"),
    (-1, " one\n"),
    (900, "ÄÖ ä b 世界 \U0001f600 e\x00f\x1cg " * 12),
    (901, "ab " * 300),
    (902, "x" * 700),
    (903, generate_text(903, 60)),
    (903, generate_text(903, 60)),
    (904, generate_text(904, 60)),
    (904, generate_text(905, 70)),
    (None, generate_text(904, 60)),
    (None, generate_text(906, 50)),
    (None, None),
    (2**62, generate_text(907, 30_000, 20_000)),
]


def make_documents_df(spark, rows, columns=("doc_id", "text"), num_partitions=3):
    """Build a DataFrame from `rows` that also contains all `CONFLICTING_COLUMNS`."""
    types = {name: pa.int64() if name == "doc_id" else pa.string() for name in columns}
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(types)
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["other"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def compute_degrees_and_components(ids, pairs):
    """Return each row's degree and the smallest ID in its connected component."""
    components = [{row} for row in range(len(ids))]
    for left, right in pairs:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    degrees = Counter(row for pair in pairs for row in pair)
    return [
        (
            degrees[row],
            min(
                (ids[member] for member in component if ids[member] is not None),
                default=None,
            ),
        )
        for row, component in enumerate(components)
    ]
