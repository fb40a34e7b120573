"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

A ledger has three tables. ``entries`` is append-only: counting a document adds a row with sign +1, and deleting or
recounting it first appends reversals of its existing rows. ``totals`` is updated by adding each batch's entries to the
previous totals, so no text is tokenized twice. ``batches`` records the applied batch ids. All three are updated in one
atomic commit, so a failed batch has no effect and replaying a batch is idempotent.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, isnull, lit
from pyspark.sql.types import StructType

from roadledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from roadledger.llm.fragments import ENCODE_BATCH_BYTES
from roadledger.llm.vocabularies import Vocabulary, json_encoder
from roadledger.sources.store import Batch, Store
from roadledger.sources.tables import create_small_dataframe

GROUP_KEYS = ["source", "lang", "tokenizer_version"]

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long"
_TABLE_SCHEMAS = {
    "entries": f"doc_id long, {_TOTALS_SCHEMA}",
    "totals": _TOTALS_SCHEMA,
    "batches": "batch_id string",
}


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_tokens`` and ``tokenizer_version`` for each input row.

    No special tokens are added, so a null or empty text has 0 tokens.
    """
    rows = documents.selectExpr(
        "bigint(doc_id)", "string(source)", "string(lang)", "string(text)"
    )
    counts = map_batches(
        rows,
        _count_tokens,
        "doc_id long, source string, lang string, n_tokens long",
        vocabulary,
    )
    return counts.withColumn("tokenizer_version", lit(vocabulary.version))


def _count_tokens(batches: Batches, vocabulary: Vocabulary) -> Iterator[Columns]:
    encode = json_encoder(vocabulary.content.value)
    for batch in split_batches_by_bytes(batches, ENCODE_BATCH_BYTES):
        yield batch["doc_id"], batch["source"], batch["lang"], np.diff(
            encode(to_utf8_bytes(batch["text"]))[1]
        )


class TokenLedger:
    """A token count ledger stored under ``root``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = Store(spark, root)

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per non-empty group. A null source or language is a valid key."""
        return self._begin().read("totals")

    def rollup(self) -> DataFrame:
        """Return the totals plus per-tokenizer-version sums over languages, sources and both, labelled by ``level``."""
        level = lit(["source and lang", "source", "lang", "all"])[
            2 * grouping("source") + grouping("lang")
        ]
        grouping_sets = [
            [*keys, "tokenizer_version"]
            for keys in (["source", "lang"], ["source"], ["lang"], [])
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP_KEYS)
            .agg(level.alias("level"), *_sum_expressions())
        )

    def apply(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if its id has already been applied.

        The ``doc_id``s in ``deleted`` are removed first, across all tokenizer versions; unknown ids are ignored. Then
        ``counts``, the output of ``count_tokens``, is upserted by id and tokenizer version, even if the source or
        language has changed. Rows that share an id within a batch are all counted. Ids are matched with null-safe
        equality, and a null count is treated as 0.
        """
        batch = self._begin()
        applied_batches = batch.read("batches")
        if not applied_batches.filter(col("batch_id") == batch_id).isEmpty():
            return False

        existing = batch.read("entries")
        affected = existing.limit(0)
        if deleted is not None:
            affected = _join_on_changed_keys(
                _filter_by_id_range(existing, deleted), deleted, ["doc_id"], "left_semi"
            )
            existing = _join_on_changed_keys(existing, deleted, ["doc_id"], "left_anti")
        if counts is not None:
            inserts = counts.selectExpr(
                "doc_id",
                *GROUP_KEYS,
                "1 AS n_documents",
                "zeroifnull(n_tokens) AS n_tokens",
            )
            inserts = batch.read("entries", [batch.append("entries", inserts)])
            superseded = _join_on_changed_keys(
                _filter_by_id_range(existing, inserts),
                inserts,
                ["doc_id", "tokenizer_version"],
                "left_semi",
            )
            affected = affected.union(superseded)
        reversals = _aggregate_net_totals(
            affected, ["doc_id", *GROUP_KEYS]
        ).withColumns({c: -col(c) for c in ("n_documents", "n_tokens")})
        batch.append("entries", reversals)

        deltas = batch.read("entries", batch.own_parts("entries")).drop("doc_id")
        batch.replace(
            "totals",
            _aggregate_net_totals(batch.read("totals").unionByName(deltas), GROUP_KEYS),
        )
        batch.replace(
            "batches",
            applied_batches.union(
                create_small_dataframe(
                    batch.spark, [(batch_id,)], _TABLE_SCHEMAS["batches"]
                )
            ).coalesce(1),
        )
        batch.commit()
        return True

    def compact(self) -> None:
        """Drop entries that cancel each other out, leaving the totals unchanged."""
        with self._begin() as batch:
            batch.replace(
                "entries",
                _aggregate_net_totals(batch.read("entries"), ["doc_id", *GROUP_KEYS]),
            )

    def _begin(self) -> Batch:
        batch = self._store.begin()
        for table, ddl in _TABLE_SCHEMAS.items():
            batch.create(table, StructType.fromDDL(ddl))
        return batch


def _sum_expressions() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]


def _aggregate_net_totals(entries: DataFrame, keys: list[str]) -> DataFrame:
    return entries.groupBy(keys).agg(*_sum_expressions()).filter("n_documents != 0")


def _filter_by_id_range(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep entries whose ``doc_id`` is null or within the id range of ``changes``.

    Ids mostly increase over time, so the range predicate skips the files of most earlier batches.
    """
    min_id, max_id = changes.agg(F.min("doc_id"), F.max("doc_id")).first()
    return entries.filter(col("doc_id").between(min_id, max_id) | isnull("doc_id"))


def _join_on_changed_keys(
    entries: DataFrame, changes: DataFrame, keys: list[str], how: str
) -> DataFrame:
    changed_keys = (
        changes.select(keys).distinct().toDF(*(f"changed_{key}" for key in keys))
    )
    return entries.join(
        changed_keys, [col(key).eqNullSafe(col(f"changed_{key}")) for key in keys], how
    )
