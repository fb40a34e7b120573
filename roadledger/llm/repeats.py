"""Exact substring deduplication: remove passages found in an earlier document, using super-k-mer partitioning.

A window's *minimiser* is the smallest hash of its word n-grams, so identical windows always share one and adjacent
windows usually do. Consecutive windows with the same minimiser are shuffled as a single string, a super-k-mer, to
that minimiser's bucket. Within a bucket, windows are sorted by their words, so matching is exact: hashes only
determine the bucket (the k-mer counting scheme of Deorowicz et al., "KMC 2", Bioinformatics 2015).

Minimisers are counted first. Those unique to one document cannot produce a duplicate, so their super-k-mers are not
shuffled. Frequent ones are salted across buckets, each forwarding only its earliest document per window for comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    sort_array,
    struct,
    when,
)

from roadledger.llm.arrays import (
    counts_to_offsets,
    expand_counts,
    find_sorted,
    list_column,
    run_starts,
    splitmix64,
    unpack_lists,
)
from roadledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    numpy_columns,
    split_batches_by_bytes,
    to_utf8_bytes,
    rebatch_by_key,
)
from roadledger.llm.corpus import ROW_KEY, select_texts_with_rows, unpack_row
from roadledger.llm.words import Words, ngram_hashes
from roadledger.llm.working import stored, materialize_with_cleanup
from roadledger.operators.joins import skew_join

WINDOW_WORDS = 50

# Super-k-mers per bucket. Bounds task memory and does not affect results.
BUCKET_STRINGS = 2048


def remove_repeated_spans(
    documents: DataFrame, window: int = WINDOW_WORDS, bucket_size: int = BUCKET_STRINGS
) -> DataFrame:
    """Remove duplicate spans from each row's ``text``, adding the original word count ``n_words`` and ``n_removed``.

    A word is removed if it is part of ``window`` consecutive words that also occur in an input document with a smaller
    id. Words are split on ASCII whitespace and compared verbatim; remaining text keeps its spacing. Rows that share an
    id are not deduplicated against each other, and rows with a null id are never matched. Null text becomes empty.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts_with_rows(documents)
    routes = materialize_with_cleanup(
        texts.sparkSession,
        "routes",
        lambda: _shared_minimisers(texts, window, bucket_size),
    )
    # Both joins are outer joins on the same columns, so Spark shuffles the corpus once and reuses the exchange.
    spans = _repeated_spans(texts.join(routes, ROW_KEY, "left"), window)
    texts_with_spans = texts.join(spans, ROW_KEY, "left").select(
        "row", "text", "spans.start", "spans.stop"
    )
    schema = (
        texts.select("row", "text")
        .schema.add("n_words", "long")
        .add("n_removed", "long")
    )
    return unpack_row(
        map_batches(texts_with_spans, _cut_spans, schema),
        "text",
        "n_words",
        "n_removed",
    )


def _shared_minimisers(texts: DataFrame, window: int, bucket_size: int) -> DataFrame:
    """Return each document's sorted ``minimisers`` shared with other documents, and the number of ``buckets`` for each."""
    texts_with_id = texts.filter("doc_id IS NOT NULL").drop("row")
    doc_minimisers = map_batches(
        texts_with_id,
        _list_minimisers,
        "doc_id long, version long, minimisers array<long>",
        window,
    )
    occurrences = stored(doc_minimisers, "minimisers").select(
        *ROW_KEY, explode("minimisers").alias("minimiser")
    )
    minimiser_stats = occurrences.groupBy("minimiser").agg(
        ceil(count("*") / bucket_size).alias("buckets"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    shared = skew_join(occurrences, minimiser_stats.filter("shared"), "minimiser")
    routes = shared.groupBy(ROW_KEY).agg(
        sort_array(collect_set(struct("minimiser", "buckets"))).alias("route")
    )
    return routes.select(
        *ROW_KEY, col("route.minimiser").alias("minimisers"), "route.buckets"
    )


def _repeated_spans(routed_texts: DataFrame, window: int) -> DataFrame:
    """Return the word ``spans`` to remove from each document. Spans may overlap."""
    schema = "bucket long, is_whole boolean, doc_id long, version long, start int, words binary"
    super_kmer_rows = map_batches(routed_texts, _pack_super_kmers, schema, window)
    bucketed = super_kmer_rows.repartition("bucket").sortWithinPartitions("bucket")
    spans = map_batches(
        bucketed,
        _sort_windows,
        "doc_id long, version long, start int, stop int, words binary",
        window,
    )

    is_confirmed = col("words").isNull()
    by_words = Window.partitionBy("words", when(is_confirmed, col("doc_id")))
    duplicates = spans.withColumn(
        "repeats", is_confirmed | (col("doc_id") > F.min("doc_id").over(by_words))
    ).filter("repeats")
    return duplicates.groupBy(ROW_KEY).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )


def super_kmers(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return text index, word offset, window count and minimiser for each super-k-mer of at most ``window`` windows."""
    # An n-gram a third of a window long is rare, yet short enough to remain the minimiser across many windows.
    ngram_size = max(window // 3, 1)
    min_hashes = ngram_hashes(words.hashes(), ngram_size)
    n_covered = 1
    ngrams_per_window = window - ngram_size + 1
    while step := min(n_covered, ngrams_per_window - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    text_idx, start = expand_counts(np.maximum(words.counts - window + 1, 0))
    minimiser = min_hashes[words.bounds[text_idx] + start]

    run_offsets = np.flatnonzero(run_starts(text_idx, minimiser))
    run_idx, split_idx = expand_counts(
        -(-np.diff(run_offsets, append=len(text_idx)) // window)
    )
    first_idx = run_offsets[run_idx] + split_idx * window
    return (
        text_idx[first_idx],
        start[first_idx],
        np.diff(first_idx, append=len(text_idx)),
        minimiser[first_idx],
    )


def _list_minimisers(batches: Batches, window: int) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        text_idx, _, _, minimiser = super_kmers(
            Words(to_utf8_bytes(batch["text"])), window
        )
        yield batch["doc_id"], batch["version"], list_column(
            minimiser, np.searchsorted(text_idx, range(len(batch) + 1))
        )


def _pack_super_kmers(batches: Batches, window: int) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(
        batch.filter(batch["minimisers"].is_valid()) for batch in batches
    ):
        words = Words(to_utf8_bytes(batch["text"]))
        text_idx, start, n_windows, minimiser = columns = super_kmers(words, window)
        shared, first_idx = np.unique(
            unpack_lists(batch["minimisers"])[0], return_index=True
        )
        route_idx = find_sorted(shared, minimiser)
        text_idx, start, n_windows, minimiser, route_idx = (
            column[route_idx >= 0] for column in (*columns, route_idx)
        )

        n_buckets = unpack_lists(batch["buckets"])[0][first_idx[route_idx]]
        doc_id, version = (
            column[text_idx] for column in numpy_columns(batch, *ROW_KEY)
        )
        salt = splitmix64(
            splitmix64((doc_id ^ version).view(np.uint64)) + start.view(np.uint64)
        ).view(np.int64)
        passages = words.passages(
            words.bounds[text_idx] + start, n_windows + window - 1
        )
        yield minimiser + salt % n_buckets, n_buckets == 1, doc_id, version, start, passages


def _sort_windows(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield confirmed duplicate spans, and windows that need a cross-bucket check along with their ``words``."""
    for batch in rebatch_by_key(batches, "bucket", BUCKET_STRINGS // 4):
        doc_id, version, start, is_unsalted = numpy_columns(
            batch, *ROW_KEY, "start", "is_whole"
        )
        words = Words(to_utf8_bytes(batch["words"]))
        row_idx, word_offset = expand_counts(words.counts - window + 1)
        first_word = words.bounds[row_idx] + word_offset
        word_ids = words.column().dictionary_encode().indices.to_numpy()
        window_keys = (
            sliding_window_view(word_ids, window)[first_word]
            .view(f"V{window * word_ids.itemsize}")
            .ravel()
        )
        _, group_ids = np.unique(window_keys, return_inverse=True)
        min_doc_id = np.full(len(group_ids), doc_id.max())
        np.minimum.at(min_doc_id, group_ids, doc_id[row_idx])
        is_duplicate = doc_id[row_idx] > min_doc_id[group_ids]

        def build_spans(
            window_idx: np.ndarray, lengths: np.ndarray | int
        ) -> list[np.ndarray]:
            source_rows = row_idx[window_idx]
            span_starts = start[source_rows] + word_offset[window_idx]
            return [
                doc_id[source_rows],
                version[source_rows],
                span_starts,
                span_starts + lengths,
            ]

        run_offsets = np.flatnonzero(run_starts(row_idx, is_duplicate))
        lengths, is_duplicate_run = (
            np.diff(run_offsets, append=len(row_idx)) + window - 1,
            is_duplicate[run_offsets],
        )
        yield *build_spans(
            run_offsets[is_duplicate_run], lengths[is_duplicate_run]
        ), pa.nulls(is_duplicate_run.sum())
        if len(unresolved := np.flatnonzero(~is_duplicate & ~is_unsalted[row_idx])):
            yield *build_spans(unresolved, window), words.passages(
                first_word[unresolved], window
            )


def _cut_spans(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        texts = to_utf8_bytes(batch["text"])
        words = Words(texts)
        (starts, list_offsets), (stops, _) = unpack_lists(batch["start"]), unpack_lists(
            batch["stop"]
        )
        text_offsets, size = (
            np.repeat(words.bounds[:-1], np.diff(list_offsets)),
            len(words.starts) + 1,
        )
        start_counts, stop_counts = (
            np.bincount(text_offsets + positions, minlength=size)
            for positions in (starts, stops)
        )
        remove_mask = np.cumsum(start_counts - stop_counts) > 0
        n_removed = np.diff(counts_to_offsets(remove_mask)[words.bounds])
        for text_idx in np.flatnonzero(n_removed):
            texts[text_idx] = words.without(
                text_idx,
                remove_mask[words.bounds[text_idx] : words.bounds[text_idx + 1]],
            )
        yield batch["row"], pa.array(texts, pa.binary()).view(
            pa.string()
        ), words.counts, n_removed
