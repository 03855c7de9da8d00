"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what the next one reads.
All but the last keep the columns of ``documents`` and only leave rows out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import compression_quality, contamination, near_duplicates, packing, quality_rules
from ordertide.llm.blocks import documents
from ordertide.session import run_folder
from ordertide.sources.tables import read_table

GOOD_FROM = 0.7
END_ID = 1


def drop_junk_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the rules learned from the labels table. Null and empty texts fail them."""
    return quality_rules.without_junk(docs, read_table(spark, data_dir, "labels"), run_folder(spark, "pipeline_rules"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that compress like good text; an empty one is scored like any other.

    The model learns from the whole documents table: most texts labelled bad
    have left ``docs`` by now.
    """
    model = compression_quality.learn(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return docs.filter(compression_quality.quality_score(spark, model) >= GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and every one without words."""
    return near_duplicates.without_near_duplicates(docs, run_folder(spark, "pipeline_near_duplicates"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item; null and empty texts hold none."""
    return contamination.without_items(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences that all hold the same mixture of sources; an empty text has its end token alone."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(docs, run_folder(spark, "pipeline_packing"), tokenizer, END_ID, turn=packing.TURN)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_junk_by_rules),
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    folder = run_folder(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
