"""Test the corpus queries and pipeline on the sample corpus and a synthetic one."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtlake.llm import queries
from courtlake.llm.corpus import read_table
from courtlake.llm.layout import materialize
from courtlake.llm.settings import SURROGATE_KEY_SETTING
from tests.llm.corpora import generate_text, collect_multiset
from tests.support import collect_records


@pytest.fixture(autouse=True)
def surrogate_key(configure):
    configure(SURROGATE_KEY_SETTING, "made-up test key")


@pytest.mark.parametrize(
    "query, label, accuracy",
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_accuracy_on_held_out_fold(spark, larger_folder, query, label, accuracy):
    labels = read_table(spark, larger_folder, "labels")
    rows = collect_records(query(spark, larger_folder).join(labels, "doc_id"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    correct = [row["predicted"] == row[label] for row in rows if row["held_out"]]
    assert sum(correct) >= accuracy * len(correct)


@pytest.fixture
def corpus_folder(table, tmp_path):
    """Return a factory that writes documents, quality labels and benchmark texts to a folder."""

    def make_folder(documents: list[tuple], items: list[str]) -> str:
        labelled_df = table(documents, "doc_id bigint, text string, quality int")
        labelled_df.drop("quality").write.parquet(f"{tmp_path}/documents.parquet")
        labelled_df.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
        benchmark = table(enumerate(items), "item_id bigint, text string")
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return make_folder


def test_every_stage_takes_effect_on_edge_cases(
    spark, table, corpus_folder, odd_documents
):
    high_quality = [(n, generate_text(100 + n, n), 1) for n in range(80)]
    low_quality = [
        (n, "### ".join(generate_text(100 + n).split()), 0) for n in range(80, 100)
    ]
    folder = corpus_folder(high_quality + low_quality, [generate_text(31, 20)])
    # The email address is fictitious.
    pii_text = f"{generate_text(32)} Mr. Ox a@b.org"
    injected_rows = [
        (30, "### ".join(generate_text(30).split())),
        (31, generate_text(31)),
        (32, pii_text),
    ]
    documents = odd_documents.unionByName(
        table(injected_rows), allowMissingColumns=True
    )
    documents = documents.withColumn("n_chars", F.lit(None).cast("bigint"))

    affected_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, documents = documents, materialize(
            stage(spark, documents, folder), name
        )
        assert documents.dtypes == before.dtypes
        affected_ids[name] = {
            row[0] for row in collect_multiset(before) - collect_multiset(documents)
        }
    assert affected_ids == {
        "quality": {30},
        "near_duplicates": {3, 6, 7, None},
        "decontamination": {31},
        "personal_data": {32},
    }
    (scrubbed,) = documents.filter("doc_id = 32").collect()
    assert "a@b.org" not in scrubbed.text and scrubbed.n_chars == len(scrubbed.text)
    pieces = corpus_pipeline.STAGES[-1][1](spark, documents, folder)
    assert collect_multiset(pieces.filter("start = 0"), "doc_id") == collect_multiset(
        documents, "doc_id"
    )


def test_pipeline_handles_empty_corpus(spark, corpus_folder):
    assert corpus_pipeline.run(spark, corpus_folder([], [])).isEmpty()
