"""Helpers for building small test corpora. All texts, insults and credentials are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from gravamen.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ta ke mi no ru sa lo ven dar il".split(),
    "bb": "sch ung ei pf zu keit ach ö ber ich".split(),
    "cc": "да не ко ми ло жи ту ра ше ны".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12345 ... !!!",
    "Ünïcödé 文字 😀 é  nbsp line\x1cfile\x85next\x00nul﻿",
    "it's  they'll\n\n  spaced   out  ",
    "<|endoftext|> WARC/1.1\r\n\r\nContent-Length: 5",
    "x" * 30_000,
    "文" * 3_000,
    "a " * 5_000,
]


def generate_text(seed, n_words, lang="aa"):
    """Generate ``n_words`` random words in the given synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_near_duplicate(text, seed, n_edits):
    """Return a near-duplicate of ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_text_df(spark, texts):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts numbered from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return create_local_df(spark, rows, "doc_id long, text string")


def with_columns_named(df, *names):
    """Add columns to test for name collisions in an operator. Each holds its name as a literal."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def collect_by_key(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_with_sample_schema(sample_dir, output_dir, table_name, rows):
    """Write rows to a Parquet table using the schema of the sample table with the same name."""
    schema = pq.read_schema(f"{sample_dir}/{table_name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows, schema), f"{output_dir}/{table_name}.parquet"
    )
