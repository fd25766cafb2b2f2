"""Jobs over a folder of corpus tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.llm import curriculum, host_quality, licences, packing, page_text, segmentation, sentence_spans, simhash, url_rules
from diamondlake.llm import language as lang
from diamondlake.llm import source_terms, vector_codes, vector_search
from diamondlake.llm.staging import in_small_batches
from diamondlake.sources.tables import read_table

# One document in five is held out of learning, by a checksum of its id.
HELD_OUT = "crc32(cast(doc_id AS STRING)) % 5 = 0"
URL_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/"))


def piece_model() -> bytes:
    """Content of the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return segmentation.model_content(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = read_table(spark, root, "documents")
    model = lang.learn_languages(docs.where(f"NOT ({HELD_OUT})"))
    return lang.identify(docs, model).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(read_table(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of every document, and when."""
    return curriculum.mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block verdict for the address of every web page."""
    return url_rules.judge_urls(read_table(spark, root, "pages"), url_rules.rule_table(spark, URL_RULES))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector."""
    return vector_search.largest_inner_products(read_table(spark, root, "embeddings"), F.expr("vec_id % 50 = 0"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it stays, judged with its source."""
    return host_quality.judge_documents(read_table(spark, root, "documents")).drop("host")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The three best segmentations of every document, and whether the best one decodes to its text."""
    docs, model = in_small_batches(read_table(spark, root, "documents")), piece_model()
    found = docs.select("doc_id", "text", segmentation.encoded(F.col("text"), model, 3).alias("found"))
    return found.select("doc_id", "found.ids", "found.score", "found.others",
                        segmentation.decoded(F.col("found.ids"), model).eqNullSafe(F.col("text")).alias("decodes"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return sentence_spans.remove_repeated_runs(read_table(spark, root, "documents")).select("doc_id", "text")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut into pieces of full token sequences, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, root, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """A code of eight codebook entries for every vector, its error and a checksum of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(read_table(spark, root, "embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(vector_codes.codebooks_digest(codebooks)))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How every source of documents differs from the others of its language, and its most telling terms."""
    return source_terms.compare_sources(read_table(spark, root, "documents"))


def file_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence of every file of the source trees, by its own notice or the nearest directory with a licence file."""
    return licences.scan_licences(read_table(spark, root, "source_files"), id_col="file_id", text_col="content")
