"""Test the quality and toxicity classifiers. Low-quality text and mild insults are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtlake.llm import quality, rule_ensemble, toxicity
from courtlake.llm.corpus import sample_labelled_documents
from tests.llm.corpora import generate_text, collect_multiset

LABELLED_SCHEMA = "doc_id bigint, text string, quality int, toxic int"
TEXT_CORRUPTIONS = [
    lambda text: "!! ".join(text.upper().split()),
    lambda text: " | ".join(text.split()),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(12)),
]


def example(doc_id: int) -> tuple:
    """Generate a labelled document with a 20% chance of being low quality.

    Toxic documents have one word between "you" and "fool"; the rest have them farther apart.
    """
    rng = random.Random(doc_id)
    is_good = rng.random() > 0.2
    is_toxic = rng.random() < 0.3
    suffix = f"you {generate_text(-doc_id, 1 if is_toxic else 4)} fool"
    text = generate_text(doc_id, rng.randint(20, 120))
    return (
        doc_id,
        f"{text if is_good else rng.choice(TEXT_CORRUPTIONS)(text)} {suffix}",
        int(is_good),
        int(is_toxic),
    )


@pytest.fixture(scope="module")
def seen(table):
    return table(map(example, range(1, 900)), LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def unseen(table):
    return table(map(example, range(1000, 1300)), LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def models(seen) -> dict:
    two_task_settings = toxicity.Ftrl(rows_per_task=500)
    return {
        quality: quality.train(seen, seen),
        toxicity: toxicity.train(seen, seen, settings=two_task_settings),
    }


@pytest.mark.parametrize(
    "classifier, label", [(quality, "quality"), (toxicity, "toxic")]
)
def test_held_out_accuracy(models, unseen, classifier, label):
    scored = classifier.score(unseen, models[classifier]).collect()
    assert (
        sum((row.score >= classifier.THRESHOLD) == row[label] for row in scored) >= 297
    )


def test_models_are_sparse(models):
    assert 0 < len(models[quality].weights) < 20 and " if " in str(models[quality])
    assert 0 < len(models[toxicity].weights) < 200


@pytest.mark.parametrize("classifier", [quality, toxicity])
def test_edge_case_scores_depend_only_on_text(models, odd_documents, classifier):
    scored = classifier.score(
        odd_documents.withColumn("score", F.lit("x")), models[classifier]
    )
    assert collect_multiset(scored.drop("score")) == collect_multiset(odd_documents)
    scores = {
        (text or "", score) for text, score in collect_multiset(scored, "text", "score")
    }
    assert len(scores) == len(dict(scores)) and all(
        0 <= score <= 1 for _, score in scores
    )


@pytest.mark.parametrize("classifier, expected", [(quality, 0.5), (toxicity, 0)])
def test_empty_tables(table, classifier, expected):
    empty_df = table([], LABELLED_SCHEMA)
    model = classifier.train(empty_df, empty_df)
    assert classifier.score(empty_df, model).isEmpty()
    (scored,) = classifier.score(table([(1, "a")]), model).collect()
    assert scored.score == pytest.approx(expected, abs=0.01)


def test_detects_toxicity_at_end_of_long_text(models, table):
    texts = ["ba do ki " * 700_000 + suffix for suffix in ("", "you ba fool")]
    clean, toxic = (
        toxicity.score(table(enumerate(texts)), models[toxicity])
        .select("score")
        .collect()
    )
    assert clean.score < 0.5 < toxic.score


def test_sampling_respects_limit_and_skips_unusable_labels(table, seen):
    assert sample_labelled_documents(seen, seen, "toxic", 50).count() == 50
    rows = [
        (1, "a", 1),
        (1, "b", 1),
        (2, "c", 0),
        (2, "c", 1),
        (3, "d", None),
        (4, "e", 7),
    ]
    df = table(
        [*rows, (None, "f", 1), (5, None, 0)], "doc_id bigint, text string, label int"
    )
    assert sorted(collect_multiset(sample_labelled_documents(df, df, "label", 9))) == [
        (1, 1, "b"),
        (5, 0, ""),
    ]


def test_computes_text_statistics(table):
    (row,) = quality.with_statistics(table([(1, "the the CAT!\n#1.\n#1.")])).collect()
    assert row.statistics == (
        5,
        4,
        5 / 3,
        0.4,
        0.4,
        0.6,
        2 / 3,
        0.15,
        0.1,
        0.1,
        0.05,
        0.1,
    )


def test_compiled_rules_learn_conjunction_and_avoid_python_udfs(table, capsys):
    x, y = np.random.default_rng(0).random((2, 600))
    model = rule_ensemble.fit({"x": x, "y": y}, ((x > 0.5) & (y <= 0.3)).astype(int))
    corners = table(
        [(0.9, 0.1), (0.9, 0.9), (0.1, 0.1), (0.1, 0.9)], "x double, y double"
    )
    scored = corners.select(F.round(model.probability(F.struct("x", "y")), 1))
    assert [score for (score,) in scored.collect()] == [1, 0, 0, 0]
    scored.explain()
    assert "Python" not in capsys.readouterr().out


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    coverage = np.vstack([np.ones(500, bool), rng.random((40, 500)) < 0.4])
    labels = (rng.random(500) < 0.15 + 0.4 * coverage[1] + 0.3 * coverage[2]).astype(
        int
    )
    weights = rule_ensemble.fit_lasso_logistic(coverage, labels, penalty=8)
    gradient = coverage @ (1 / (1 + np.exp(-weights @ coverage)) - labels)
    active = np.flatnonzero(weights)[1:]
    assert {1, 2} <= set(active) and len(active) < 15
    assert gradient[[0, *active]] == pytest.approx(
        [0, *(-8 * np.sign(weights[active]))], abs=0.01
    )
    assert abs(gradient).max() < 8.01


def test_ftrl_pass_matches_published_update_rule():
    ftrl = toxicity.Ftrl(hash_bits=10, alpha=0.5, l1=0.2, l2=0.1)
    texts = pa.array(["a b c", "c d", "", "a a e", "c b a"] * 3)
    labels = [1, 0, 0, 1, 0] * 3
    z, n = [0.0] * 1024, [0.0] * 1024
    for feature_ids, label in zip(ftrl.features(texts), labels, strict=True):
        thresholded = {
            i: math.copysign(max(abs(z[i]) - 0.2, 0), -z[i]) for i in feature_ids
        }
        weights = {
            i: thresholded[i] / ((1 + math.sqrt(n[i])) / 0.5 + 0.1) for i in feature_ids
        }
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i in feature_ids:
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2

    initial_state = pa.table({"feature": [0], "z": [0.0], "n": [0.0]})
    state = ftrl.learn(
        initial_state, pa.table({"text": texts, "label": labels})
    ).to_pydict()
    expected = {i: value for i, value in enumerate(z) if abs(value) > 0.1}
    assert dict(zip(state["feature"], state["z"])) == pytest.approx(expected, rel=1e-4)
