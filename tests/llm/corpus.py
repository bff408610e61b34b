"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.compare import create_df

# Names chosen to collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "version",
    "row",
    "slot",
    "node",
    "place",
    "kept",
    "reason",
    "site",
    "lines",
    "ids",
    "start",
    "a.b",
)

# Edge cases: null, empty, whitespace-only, non-Latin scripts, control characters and special tokens.
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\r\n\v\f ",
        "a",
        "\0",
        "two words",
        "It's 12 o'clock, isn't it?",
    ),
    "x  y   z \n w\n\nv",
    *(
        "言葉 と 言葉。",
        "ΟΔΟΣ İstanbul ǅ",
        "😀 😀😀",
        "e\u0301 \u0301x J\u030c",
        "a\u00a0 b \u2003c\u3000 \x85d \x1ce",
    ),
    *(
        "<|endoftext|>",
        "a  <|endoftext|> b.\n<|startoftext|>c",
        "<|ENDOFTEXT|> <|endoftext",
        "End.\nStart,\n\n'tis.'s",
    ),
)


def generate_text(seed, num_words):
    """Generate random pseudo-words. Texts with different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "nu", "ré", "sta", "the", "vor", "zin"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edit_words(text, seed, num_edits):
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples and add ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (*row, *("en", "site")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    docs = create_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        full_rows,
    )
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).coalesce(partitions)


def sample_rows(folder, table, *columns):
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(sql, **tables):
    """Run a DuckDB query over the given DataFrames and return an Arrow table."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()
