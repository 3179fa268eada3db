"""Ready-to-run jobs: each applies one operator to a whole table of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecrawl.llm import bpe, collocations, decontaminate, jaccard, language, line_dedup, ngram_lm, packed_tokens, quality, shards, warc
from lakecrawl.session import read_table


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document once lines that other documents hold are gone."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, with each document's place."""
    placed = shards.assign_shards(read_table(spark, tables, "documents").select("doc_id", "text"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every text encoded with the 50k byte-level vocabulary and decoded again."""
    docs = bpe.encode_documents(read_table(spark, tables, "documents").select("doc_id", "text"), bpe.vocabulary("byte_bpe_50k.json"))
    decimal = F.array_join(F.col("ids").cast("array<string>"), ",")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every text in packed token files, as read back from them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return packed_tokens.read_packed(packed_tokens.pack_documents(docs, bpe.vocabulary("word_bpe_49k.json")))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs from the labels."""
    docs, labels = (read_table(spark, tables, t) for t in ("documents", "labels"))
    return quality.judge_documents(docs, labels)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document and whether the evidence suffices."""
    return language.identify_documents(read_table(spark, tables, "documents")).select("doc_id", "language", "confidence", "accepted")


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every web page from its text, markup, address and host."""
    pages, docs = (read_table(spark, tables, t) for t in ("pages", "documents"))
    return language.identify_pages(pages, docs).select("page_id", "language", "confidence", "accepted")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with its score."""
    docs, benchmark = (read_table(spark, tables, t) for t in ("documents", "benchmark"))
    return decontaminate.find_leaks(docs, benchmark)


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Every text's probability under a model of six sevenths of the documents."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = ngram_lm.score_documents(docs.withColumn("train", ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.near_duplicates(read_table(spark, tables, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every web page in WARC archives, as read back from them."""
    index = warc.write_archives(read_table(spark, tables, "pages"))
    return warc.read_records(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language."""
    return collocations.find_collocations(read_table(spark, tables, "documents").select("lang", "text"))
