"""The training corpus, from raw documents to piece ids.

Each stage reads what the stage before it stored, so a failed run loses one stage at
most and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import jobs
from orderlake.llm.shared_tables import stored

STAGES = [
    ("quality_classifier", jobs.keep_good_quality),
    ("quality_rules", jobs.keep_regular),
    ("simhash_near_dedup", jobs.keep_one_of_each),
    ("mix_sources", jobs.take_mix),
    ("encode_pieces", jobs.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
