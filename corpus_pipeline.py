"""Build a packed training set from raw documents: toxicity filtering, exact, near and substring dedup, then packing.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``documents`` and
``labels`` tables. Its result is written to the shared checkpoint directory and read back, so losing an executor only
recomputes part of one stage. All stages except the last preserve their input columns. They accept nulls in any column,
duplicate rows, extra columns of any name and empty tables; null text is treated as an empty string.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, substring, when

from roadledger.llm.corpus import read_corpus_table
from roadledger.llm.exact_copies import drop_exact_duplicates
from roadledger.llm.packing import chunk_documents, training_sequences
from roadledger.llm.queries import TRAINING_TOKENIZER, sequence_layout, toxicity_model
from roadledger.llm.repeats import remove_repeated_spans
from roadledger.llm.similar.join import drop_near_duplicates
from roadledger.llm.toxicity import drop_toxic
from roadledger.llm.vocabularies import Vocabulary, tokenizer_file
from roadledger.llm.working import materialize_with_cleanup, read_or_compute
from roadledger.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the smallest id per group."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Texts are linked into clusters using a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur in a document with a smaller id.

    Documents with all words removed are dropped, those with some removed have ``n_chars`` recomputed, and the rest
    are unchanged.
    """
    metadata = struct("*").withField("text", substring("text", 1, 0))
    deduplicated = remove_repeated_spans(
        docs.select("doc_id", "text", metadata.alias("rest"))
    )
    row = col("rest").withField("text", when(col("rest.text").isNotNull(), col("text")))
    if "n_chars" in docs.columns:
        updated_n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("rest.n_chars")
        )
        row = row.withField("n_chars", updated_n_chars)
    return (
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk within the packed 2,048-token sequences."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""

    def apply_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for name, stage in STAGES:
            docs = materialize_with_cleanup(
                spark, name, partial(stage, spark, docs, sf_dir)
            )
        return docs

    return materialize_with_cleanup(spark, "training-set", apply_stages)


def write_training_dataset(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each filtering stage's documents under ``output``, and the packed token ids to ``<output>/sequences``.

    Rerunning after an interruption resumes from the first incomplete stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = read_or_compute(
            spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
        )
    chunks = chunk_documents(
        docs, Vocabulary.read(spark, tokenizer_file(TRAINING_TOKENIZER))
    )
    return read_or_compute(
        spark, f"{output}/sequences", partial(training_sequences, chunks)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder to write to")
    options = parser.parse_args()
    print(
        write_training_dataset(build_session(), options.tables, options.output).count(),
        "sequences",
    )
