"""Preparing a training corpus from raw documents, in five steps.

1. Documents that fail the quality rules go.
2. Of each group of near duplicates one document stays.
3. Passages that stand earlier in the corpus are cut.
4. Sources are sampled towards their target shares.
5. What is left is encoded as token ids.

``STAGES`` lists the steps in order.  Each takes (spark, documents, tables folder) and returns the
documents it leaves, in the columns it got; the last returns doc_id, n_tokens and ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.bpe import encode_documents
from patronage.llm.common import keep_rows, read, row_id
from patronage.llm.mixing import mix_documents
from patronage.llm.quality_rules import judge_documents
from patronage.llm.repeats import without_repeats
from patronage.llm.simhash import one_per_group
from patronage.sources.sinks import shared_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the rules for text quality, in view of how their source does.

    Rows are judged by their own text, so ids may repeat or be missing.
    """
    judged = judge_documents(docs.withColumn("__row", row_id(docs)), id_col="__row")
    return keep_rows(docs, judged.where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts get shorter, so their length is counted again."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids are little-endian unsigned 32-bit numbers."""
    tokens = (F.length("ids") / 4).cast("long")
    return encode_documents(docs).select("doc_id", tokens.alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents.

    What a stage leaves is written to a new folder under the shared checkpoint folder and read from
    there by the next, so a lost executor never sets the job back by more than a stage.  A stage's
    folder goes once the next one is written; the last one stays, as the result is read from it.
    """
    folder = os.path.join(shared_dir(spark), "patronage", "corpus", uuid.uuid4().hex)
    docs, before = read(spark, tables_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            _delete(spark, before)
        before = path
    return STAGES[-1][1](spark, docs, tables_dir)
