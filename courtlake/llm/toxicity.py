"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Each feature has its own learning rate, and L1 regularisation keeps uninformative weights at exactly
zero (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). The model is therefore
sparse enough to broadcast, and scoring needs no shuffle. Each training task makes one pass over its
partition of the examples, and Spark averages the optimiser states between epochs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.corpus import (
    sample_labelled_documents,
    text_or_empty,
    deterministic_uniform,
)
from courtlake.llm.layout import materialize
from courtlake.llm.words import bounded_batches, split_words

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.5

_BIAS_INDEX = 0
_DEFAULT_BIAS = -5.0
_STATE_SCHEMA = "feature bigint, z double, n double"


@dataclass(frozen=True)
class Ftrl:
    """Hyperparameters, feature hashing and the update rule for FTRL-proximal.

    ``patterns`` lists the word offsets of each n-gram or skip-gram type. Word stems are also used
    as features, so that unseen inflections are recognised. The per-feature state is ``z``, the
    adjusted sum of gradients, and ``n``, the sum of squared gradients.
    """

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    stem_length: int = 5
    hash_bits: int = 24
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    passes: int = 4
    rows_per_task: int = 10_000

    def features(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct hashed feature indices of each text, including the bias index."""
        for batch in bounded_batches([pa.record_batch({"text": texts})]):
            words = split_words(batch["text"])
            text_prefixes = words.owners().astype(np.int64) << self.hash_bits
            bias_keys = np.arange(len(batch)) << self.hash_bits | _BIAS_INDEX
            ngrams = [
                *map(words.grams, self.patterns),
                words.stems(self.stem_length).grams([0]),
            ]
            keys = [bias_keys]
            for hashes, starts in ngrams:
                keys.append(
                    text_prefixes[starts]
                    | (hashes >> (64 - self.hash_bits)).view(np.int64)
                )
            keys = np.sort(np.concatenate(keys))
            keys = keys[np.diff(keys, prepend=-1) > 0]
            yield from np.split(
                keys % (1 << self.hash_bits), np.searchsorted(keys, bias_keys[1:])
            )

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the state. A weight is zero unless ``abs(z)`` exceeds ``l1``."""
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: pa.Table, examples: pa.Table) -> pa.Table:
        """Run one online pass over ``text`` and ``label`` and return the updated state.

        Features with ``abs(z) <= l1 / 2`` are pruned from the state after the pass.
        """
        all_z, all_n = np.zeros((2, 1 << self.hash_bits), np.float32)
        all_z[state["feature"]], all_n[state["feature"]] = state["z"], state["n"]
        for batch in examples.to_batches():
            for indices, label in zip(
                self.features(batch["text"]), batch["label"].to_pylist()
            ):
                z, n = all_z[indices], all_n[indices]
                weights = self.weights(z, n)
                gradient = _sigmoid(weights.sum()) - label
                all_n[indices] = new_n = n + gradient**2
                all_z[indices] = (
                    z + gradient - weights * (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
                )
        retained_indices = np.flatnonzero(
            (all_z > self.l1 / 2) | (all_z < -self.l1 / 2)
        )
        z = all_z[retained_indices].astype(float)
        n = all_n[retained_indices].astype(float)
        return pa.table({"feature": retained_indices, "z": z, "n": n})


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights and their feature indices: at most ``2 ** hash_bits``, usually far fewer."""

    settings: Ftrl
    coordinates: np.ndarray
    weights: np.ndarray


def train(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: Ftrl = Ftrl(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents (see ``corpus.sample_labelled_documents``).

    With no training examples, returns a bias-only model that scores every text near 0.
    """
    examples = materialize(
        sample_labelled_documents(documents, labels, label, max_rows),
        "toxicity-examples",
    )
    tasks = math.ceil(examples.count() / settings.rows_per_task)
    if not tasks:
        return ToxicityModel(
            settings, np.array([_BIAS_INDEX]), np.array([_DEFAULT_BIAS])
        )
    state = pa.table({"feature": [_BIAS_INDEX], "z": [0.0], "n": [0.0]})
    for epoch in range(settings.passes):
        state = _train_epoch(examples, state, settings, tasks, seed=epoch)
    weights = settings.weights(state["z"].to_numpy(), state["n"].to_numpy())
    return ToxicityModel(
        settings, state["feature"].to_numpy()[weights != 0], weights[weights != 0]
    )


def _train_epoch(
    examples: DataFrame, state: pa.Table, settings: Ftrl, tasks: int, seed: int
) -> pa.Table:
    """Randomly partition the examples, train each partition from ``state``, and average states."""

    def train_partition(partition: pa.Table) -> pa.Table:
        return settings.learn(state, partition.sort_by("draw"))

    randomised = examples.withColumn(
        "draw", deterministic_uniform(F.lit(seed), "doc_id")
    )
    partitions = randomised.withColumn("share", F.floor(F.col("draw") * tasks)).groupBy(
        "share"
    )
    means = [(F.sum(name) / tasks).alias(name) for name in ("z", "n")]
    return (
        partitions.applyInArrow(train_partition, _STATE_SCHEMA)
        .groupBy("feature")
        .agg(*means)
        .toArrow()
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the predicted probability that the full text is toxic.

    Null and empty texts get the bias-only score. Rows are scored on their text alone, so null or
    duplicate ids and duplicate rows have no effect. An existing ``score`` column is replaced; other
    columns pass through. Empty input returns an empty DataFrame.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        (model.coordinates, model.weights)
    )
    settings = model.settings

    @F.arrow_udf("double")
    def probability_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << settings.hash_bits, np.float32)
        weights.put(*broadcast_weights.value)
        for texts in batches:
            margins = (
                weights[indices].sum(dtype=float)
                for indices in settings.features(texts)
            )
            yield pa.array(map(_sigmoid, margins), pa.float64())

    return documents.withColumn("score", probability_udf(text_or_empty()))


def _sigmoid(margin: float) -> float:
    return (1 + math.tanh(margin / 2)) / 2
