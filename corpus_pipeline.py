"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage's output is written as Parquet to the session's shared directory and read by the next
stage, so losing an executor only requires recomputing tasks of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from courtlake.llm import stages
from courtlake.llm.corpus import read_table
from courtlake.llm.layout import materialize

STAGES = [
    ("quality", stages.filter_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.decontaminate),
    ("personal_data", stages.scrub_personal_data),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packed output."""
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, sf_dir), name)
    return documents
