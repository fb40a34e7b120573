"""A toxicity classifier regularised against identity-term bias.

The model is a sparse logistic regression on words and word prefixes. Each labelled sentence containing an identity
term is paired with counterfactuals that substitute other terms from the same category, and the squared logit
difference is added to the loss (counterfactual logit pairing: Garg et al., "Counterfactual fairness in text
classification through robustness", AIES 2019). This keeps mentions of frequently targeted groups from becoming
predictors of toxicity.

Spark samples the examples, selects the features and builds the sparse rows; the model is then fitted to that bounded
sample on the driver. Scoring is a map-only operation over whole texts.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, sqrt, xxhash64

from roadledger.llm.arrays import isin_sorted, find_sorted, run_starts
from roadledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from roadledger.llm.corpus import select_texts
from roadledger.llm.identities import IDENTITY_TERMS, IdentitySwapper
from roadledger.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from roadledger.llm.words import ALPHANUMERIC, Words, casefold_text
from roadledger.llm.working import stored
from roadledger.sources.scratch import scratch_scope

# Use the full word and its byte prefixes as features, so learned weights generalise across inflections.
WORD_VIEWS = (None, 4, 6)

PRIOR_LOGIT = -3.0

# Each toxic example contributes up to this many candidates from a shortlist of the highest-scoring features.
CANDIDATES_PER_TEXT = 32
SHORTLIST_SIZE = 100_000


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and regularisation strengths."""

    # Upper bounds on the number of labelled documents per class and the number of features.
    examples_per_class: int = 20_000
    features: int = 1024
    sparsity: float = 0.1
    counterfactual: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Logistic regression parameters: feature hashes in ascending order, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text. A null or empty text has no features."""
        return sigmoid(
            self.bias
            + _build_design_matrix(to_utf8_bytes(texts), self.features).times(
                self.weights
            )
        )

    def to_json(self) -> str:
        return json.dumps(
            {
                "features": self.features.tolist(),
                "weights": self.weights.tolist(),
                "bias": self.bias,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        params = json.loads(text)
        return cls(
            np.array(params["features"], np.int64),
            np.array(params["weights"], float),
            params["bias"],
        )


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` for every input row, including null or duplicate ids."""
    return map_batches(
        select_texts(documents).drop("version"),
        _score_texts,
        "doc_id long, score double",
        model,
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Each score depends only on the row's text."""
    df = select_texts(documents, whole_rows=True).select("row")
    return map_batches(df, _keep_clean, df.schema, model, threshold).select("row.*")


def _score_texts(batches: Batches, model: ToxicityModel) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        yield batch["doc_id"], model.scores(batch["text"])


def _keep_clean(
    batches: Batches, model: ToxicityModel, threshold: float
) -> Iterator[Columns]:
    text_batches = (
        batch.append_column("text", batch["row"].field("text").cast(pa.binary()))
        for batch in batches
    )
    for batch in split_batches_by_bytes(text_batches):
        yield [batch["row"].filter(model.scores(batch["text"]) < threshold)]


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on documents joined to ``labels`` on ``doc_id``, where ``toxic`` is 1 or 0.

    Other label values and null ids are ignored. Texts are deduplicated and treated as toxic if any duplicate is
    labelled toxic. If either class has no examples, the result is a constant model that accepts every text.
    """
    with scratch_scope(documents.sparkSession):
        examples = stored(
            _sample_training_examples(documents, labels, config.examples_per_class),
            "examples",
        )
        if not len(features := _select_features(examples, config.features)):
            return ToxicityModel(features, np.empty(0), PRIOR_LOGIT)
        schema = "version long, toxic int, variant int, columns array<int>, values array<float>"
        featurized = map_batches(
            examples,
            _describe,
            schema,
            features,
            IdentitySwapper(config.identity_terms),
        )
        # Sort so that the fit is independent of partitioning.
        sample = featurized.toArrow().sort_by(
            [("version", "ascending"), ("variant", "ascending")]
        )

    labelled, deltas = (
        sample.filter(predicate(sample["toxic"]))
        for predicate in (pc.is_valid, pc.is_null)
    )
    matrices = (
        SparseRows.from_lists(table["columns"], table["values"], len(features))
        for table in (labelled, deltas)
    )
    weights, bias = fit_paired_logistic(
        *matrices, labelled["toxic"].to_numpy(), config.sparsity, config.counterfactual
    )
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    distinct_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .dropna()
        .distinct()
    )
    toxic, clean = (
        distinct_labels.filter(f"toxic = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (1, 0)
    )
    # Broadcast the sampled labels to avoid shuffling the corpus; the limits bound the broadcast size.
    sampled = select_texts(documents).join(broadcast(toxic.union(clean)), "doc_id")
    return sampled.groupBy("version", "text").agg(F.max("toxic").alias("toxic"))


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most associated with toxicity, ranked by a two-proportion z-score.

    A feature must occur in at least two toxic texts, at more than twice its rate in clean texts. It must also rank
    among the top features of some toxic text, so that one heavily duplicated text cannot dominate the selection.
    """
    num_texts, num_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    if num_toxic in (0, num_texts):
        return np.empty(0, np.int64)
    counts = map_batches(
        examples, _count_holders, "feature long, holders long, toxic long"
    )
    doc_freq = F.sum("holders")
    toxic_freq = F.sum("toxic")
    z_score = (toxic_freq - doc_freq * num_toxic / num_texts) / sqrt(
        doc_freq * (1 - doc_freq / (num_texts + 1))
    )
    is_predictive = (toxic_freq > 1) & (
        toxic_freq / num_toxic > 2 * (doc_freq - toxic_freq) / (num_texts - num_toxic)
    )
    scored = (
        counts.groupBy("feature")
        .agg(is_predictive.alias("tells"), z_score.alias("lean"))
        .filter("tells")
    )
    shortlist = (
        scored.orderBy(desc("lean"), "feature")
        .limit(SHORTLIST_SIZE)
        .toArrow()["feature"]
        .to_numpy()
    )
    candidates = map_batches(
        examples.filter("toxic = 1"), _nominate, "place long", shortlist
    ).distinct()
    return np.sort(
        shortlist[np.sort(candidates.toArrow()["place"].to_numpy())[:max_features]]
    )


def _nominate(batches: Batches, shortlist: np.ndarray) -> Iterator[Columns]:
    order = np.argsort(shortlist)
    for batch in split_batches_by_bytes(batches):
        matrix = _build_design_matrix(to_utf8_bytes(batch["text"]), shortlist[order])
        shortlist_indices = order[matrix.columns]
        ranks = np.arange(len(shortlist_indices)) - np.searchsorted(
            matrix.rows, matrix.rows
        )
        yield [
            shortlist_indices[np.lexsort((shortlist_indices, matrix.rows))][
                ranks < CANDIDATES_PER_TEXT
            ]
        ]


def _extract_feature_occurrences(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each feature occurrence, and the word count of each text."""
    words = Words([casefold_text(text) for text in texts], ALPHANUMERIC)
    hashes = [
        words.hashes(length).view(np.int64) ^ view
        for view, length in enumerate(WORD_VIEWS)
    ]
    return (
        np.tile(np.repeat(np.arange(len(texts)), words.counts), len(hashes)),
        np.concatenate(hashes),
        words.counts,
    )


def _count_holders(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        text_indices, hashes, _ = _extract_feature_occurrences(
            to_utf8_bytes(batch["text"])
        )
        order = np.lexsort((text_indices, hashes))
        unique_indices = order[run_starts(hashes[order], text_indices[order])]
        features, inverse, doc_freq = np.unique(
            hashes[unique_indices], return_inverse=True, return_counts=True
        )
        yield features, doc_freq, np.bincount(
            inverse, batch["toxic"].to_numpy()[text_indices[unique_indices]]
        ).astype(np.int64)


def _build_design_matrix(texts: list[bytes], features: np.ndarray) -> SparseRows:
    """Build square-root term frequencies, length-normalised because longer texts have more chance matches."""
    text_indices, hashes, word_counts = _extract_feature_occurrences(texts)
    in_vocab = isin_sorted(hashes, features)
    packed_indices, counts = np.unique(
        text_indices[in_vocab] << 32 | find_sorted(features, hashes[in_vocab]),
        return_counts=True,
    )
    rows, columns = np.divmod(packed_indices, 1 << 32)
    return SparseRows(
        rows,
        columns,
        np.sqrt(counts) / (1 + word_counts[rows] / 100) ** 0.25,
        (len(texts), len(features)),
    )


def _describe(
    batches: Batches, features: np.ndarray, swapper: IdentitySwapper
) -> Iterator[Columns]:
    """Yield a feature vector for each example and a feature delta with a null label for each counterfactual."""
    for batch in split_batches_by_bytes(batches):
        texts = to_utf8_bytes(batch["text"])
        yield batch["version"], batch["toxic"], np.zeros(
            len(texts), int
        ), *_build_design_matrix(texts, features).to_lists()
        swaps = [
            (row, variant, *pair)
            for row, text in enumerate(texts)
            for variant, pair in enumerate(swapper.pairs(text))
        ]
        if swaps:
            row_indices, variants, originals, swapped = map(list, zip(*swaps))
            deltas = _build_design_matrix(originals, features).minus(
                _build_design_matrix(swapped, features)
            )
            yield batch["version"].take(row_indices), pa.nulls(
                len(swaps)
            ), variants, *deltas.to_lists()
