"""From raw documents to a training mix: filter, deduplicate, decontaminate, mask and mix.

``run`` applies the ``STAGES`` in order to the ``documents`` table of a folder.  Each
stage gets the documents that the one before kept and is written as Parquet under
the session's shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pampa.llm.decontamination import remove_documents
from pampa.llm.mixing import draw_mix
from pampa.llm.secrets import mask_secrets
from pampa.llm.similar_documents import keep_one_of_similar
from pampa.llm.toxicity import score_toxicity
from pampa.session import new_run_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learned from the ``labels`` table finds more likely clean than toxic."""
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return keep_one_of_similar(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no notable share of the ``benchmark`` table."""
    return remove_documents(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with leaked credentials masked in their texts."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in their target proportions by source, with output shards."""
    return draw_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix made from the ``documents`` table in ``sf_dir``, through all stages."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
