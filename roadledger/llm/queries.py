"""Predefined queries that run each corpus operator with its production settings on the tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from roadledger.llm import (
    aligned_lines,
    byte_pairs,
    exact_copies,
    licenses,
    packing,
    repeats,
    toxicity,
)
from roadledger.llm.corpus import read_corpus_table
from roadledger.llm.fragments import TOKEN_ID
from roadledger.llm.license_notices import BASE_PHRASES
from roadledger.llm.neighbours.lists import nearest_neighbours
from roadledger.llm.similar.join import similarity_groups
from roadledger.llm.similar.shingles import Similarity
from roadledger.llm.token_totals import TokenLedger, count_tokens
from roadledger.llm.vocabularies import Vocabulary, tokenizer_file
from roadledger.sources.scratch import new_scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return _read_documents(spark, folder).select("doc_id", "text")


def token_totals(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Record the corpus in a new ledger and return document and token counts by source, language and tokenizer version."""
    vocabulary = Vocabulary.read(
        spark, tokenizer_file(TRAINING_TOKENIZER, tokenizer_folder)
    )
    ledger = TokenLedger(spark, new_scratch_path(spark, "token-ledger"))
    ledger.apply("corpus", count_tokens(_read_documents(spark, folder), vocabulary))
    return ledger.totals()


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count at Jaccard threshold 0.9 on three-word shingles."""
    return similarity_groups(
        _read_texts(spark, folder), Similarity(width=3, threshold=0.9), count_links=True
    )


def without_copied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that align with an earlier document from each document's text."""
    return aligned_lines.remove_aligned_blocks(_read_texts(spark, folder))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's explicit MIT, Apache and GPL mentions, all detected licences and highest match coverage."""

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(col(matches_col)["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return (
        licenses.scan_licenses(_read_texts(spark, folder))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.word").alias("first_word"),
            array_max("base.word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            zeroifnull(array_max("matches.coverage")).alias("score"),
        )
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.read(
        spark, tokenizer_file(MULTILINGUAL_RANKS, tokenizer_folder)
    )
    encoded = byte_pairs.encode_documents(_read_texts(spark, folder), vocabulary)
    return byte_pairs.decode_documents(encoded, vocabulary).select(
        "doc_id",
        (octet_length("ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_layout(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed 2,048-token sequences, with a checksum in place of its token ids."""
    vocabulary = Vocabulary.read(
        documents.sparkSession, tokenizer_file(TRAINING_TOKENIZER, tokenizer_folder)
    )
    return packing.pack_sequences(
        packing.chunk_documents(documents, vocabulary)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(_read_texts(spark, folder), tokenizer_folder)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(col("vec_id") % 100 == 0))


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out 20% of the document ids for evaluation."""
    labels = read_corpus_table(spark, folder, "labels")
    return toxicity.train_toxicity(
        _read_texts(spark, folder), labels.filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it was held out from training."""
    scored = toxicity.score_documents(
        _read_texts(spark, folder), toxicity_model(spark, folder)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 50-word spans duplicated from an earlier document, and hash the remaining text."""
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduplicated = repeats.remove_repeated_spans(_read_texts(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the group's retained (newest) document."""
    return exact_copies.find_duplicate_groups(
        _read_texts(spark, folder), keep="largest"
    )
