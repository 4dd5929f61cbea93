"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, data_dir) and works on what the stage before
it kept; ``data_dir`` holds the other tables. ``run`` applies them all,
writing every stage's result to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.decontamination import find_passages
from clickscope.llm.mixing import mixed_documents
from clickscope.llm.sharding import shard_rows
from clickscope.llm.similar_documents import similar_documents
from clickscope.llm.tables import read_table, saved
from clickscope.llm.toxicity import THRESHOLD, is_held_out, labelled_documents, learn_toxicity, score_toxicity

SHARDS = 24
#: Shorter benchmark items, such as a bare "yes", also stand in many clean documents.
LEAST_ITEM_WORDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those predicted toxic, by a lexicon learned from the labels."""
    model = learn_toxicity(labelled_documents(docs, read_table(spark, data_dir, "labels"), is_held_out()))
    toxic = score_toxicity(docs, model).where(F.col("score") >= THRESHOLD)
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    copies = similar_documents(docs).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that hold a passage of a benchmark item of ``LEAST_ITEM_WORDS`` words or more."""
    found = find_passages(docs, read_table(spark, data_dir, "benchmark")).where(F.col("item_words") >= LEAST_ITEM_WORDS)
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many words as before, with every source at its target: documents are dropped or repeated."""
    return mixed_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their place in it, for shards of near equal bytes."""
    sized = docs.withColumn("_bytes", F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    return shard_rows(sized, SHARDS, "_bytes", "text", "doc_id").drop("_bytes")


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_by_source),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    rounds = saved(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = rounds.save(stage(spark, docs, data_dir))
    return docs
