"""From raw documents to training sequences, in five stages.

Documents without a recognisable language go, one document of each group of near
duplicates stays, repeated passages are cut, sources are mixed to their target weights in
training order, and texts become sequences of vocabulary pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.llm import curriculum, jobs, language, segmentation, sentence_spans, simhash
from diamondlake.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language most of their words agree on."""
    found = language.language(F.col("text"), language.learn_languages(docs))
    return docs.where((found["lang_pred"] != language.UNDETERMINED) & (found["score"] >= 0.5))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those with nothing else go."""
    cut = sentence_spans.remove_repeated_runs(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where(F.trim("text") != "")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every reading of a document in the training mix, in order."""
    return curriculum.training_order(docs)


def piece_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The best segmentation of each text into vocabulary pieces, and where the next best differ."""
    return segmentation.encode_documents(docs, jobs.piece_model()).select("doc_id", "ids", "score", "others")


STAGES = [
    ("language ID", known_language),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("piece sequences", piece_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{new_work_dir(spark, 'corpus')}/{name.replace(' ', '-')}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
