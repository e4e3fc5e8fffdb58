"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = """entry text_key _own_key _n_words row count size kept score n_words n_tokens start host spans
                    sections component_id contaminated copies labels odd.name""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def random_words(seed, n_words, vocabulary=5000):
    """Generate seeded random words in which long n-grams are unlikely to repeat."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def text(*runs):
    return " ".join(word for run in runs for word in run)


def apply_random_edits(words, seed, n_edits):
    rng, result = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), n_edits):
        result[position] = f"edit{seed}x{position}"
    return result


def edge_case_rows():
    """Return edge cases: null, empty, blank and long texts, special characters, null and duplicate ids, duplicate rows."""
    shared_text = text(random_words("odd", 70))
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c ", "a"),
        (9004, "One", "b"),
        (9005, "ÉCOLE école Kelvin İ 😀😀 é\x00nul line <|endoftext|> it's\n\n", "é"),
        (9006, text(random_words("long", 30_000)), "b"),
        (9007, "x" * 5000 + " " + "ab " * 300, "b"),
        (9008, shared_text, "a"),
        (9008, shared_text, "a"),
        (9009, shared_text, None),
        (9009, text(random_words("other", 60)), "b"),
        (None, shared_text, "a"),
        (None, None, None),
        (-5, text(random_words("negative", 25)), "b"),
    ]


def table(rows):
    padded = [(*row, "web")[:3] for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in padded], DOCUMENTS_SCHEMA
    )


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame with conflicting column names and ``position``, the index in ``rows``."""
    documents = table(rows).append_column(
        "position", pa.array(range(len(rows)), pa.int64())
    )
    for name in CONFLICTING_COLUMN_NAMES:
        documents = documents.append_column(
            name, pa.array(["mine"] * len(rows), pa.string())
        )
    return spark.createDataFrame(documents).repartition(3)


def collect_in_input_order(df):
    """Collect rows in input order and assert that the passthrough columns are preserved."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["position"])
    assert [row["position"] for row in rows] == list(range(len(rows)))
    assert all(
        row[name] == "mine"
        for row in rows
        for name in ("entry", "text_key", "_own_key", "row", "odd.name")
    )
    return rows


def sample_rows(dataset, table_name="documents", columns=("doc_id", "text", "source")):
    return [
        tuple(row[column] for column in columns) for row in dataset.rows(table_name)
    ]


def collect_by_id(df, *columns):
    return {
        row[0]: tuple(row[1:]) for row in df.select(df.columns[0], *columns).collect()
    }
