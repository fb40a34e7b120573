"""Helpers for generating small synthetic corpora and checking query results on them."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from roadledger.statements import statement
from tests.support import make_arrow_table, sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "version row key content range run size start length score family words line a.b".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(min(num_edits, len(words))):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.randrange(50)}"], [], [words[index], "extra"]]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering nulls, empty and very long texts, ties, duplicate rows and extreme IDs."""
    long_text = generate_text(1, 60_000)
    duplicate_text = generate_text(2, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "one"),
        (5, "ONE", "en", "web"),
        (6, "Ünï çödé 🙂 \x00 \x1c it's 12,5 \n\n  end ", None, "web"),
        (7, long_text, "en", None),
        (8, long_text + " and more"),
        (9, duplicate_text),
        (9, duplicate_text),
        (10, duplicate_text),
        (11, generate_text(3, 70)),
        (11, generate_text(4, 70)),
        (None, duplicate_text),
        (None, generate_text(5, 70)),
        (None, None),
        (-(2**63), "la " * 700),
        (2**63 - 1, "la " * 300),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def assert_matches_statement(
    result_df: DataFrame, corpus_dir: str, statement_name: str
) -> None:
    """Assert that the result matches the named SQL statement run in DuckDB, comparing only the statement's columns."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement(statement_name)).to_arrow_table()
    actual = result_df.select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert sorted_tuples(actual) == sorted_tuples(expected)
