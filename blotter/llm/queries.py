"""Runnable queries of the corpus operators, each over whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.llm.bpe import encode
from blotter.llm.fill_in_middle import fill_in_middle, restored
from blotter.llm.jaccard_join import near_copies
from blotter.llm.licenses import find_licenses, known_licenses
from blotter.llm.order_minhash import with_next
from blotter.llm.packing import pack
from blotter.llm.personal_data import KINDS, find, fit_field
from blotter.llm.repeated_strings import cut_repeated
from blotter.llm.resampling import fit_sampler
from blotter.llm.shared_passages import cut_shared_passages
from blotter.llm.tables import read
from blotter.llm.vector_forest import near_vectors
from blotter.llm.warc import read_archives, write_archives
from blotter.session import new_output_dir


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back, and list their records."""
    folder = new_output_dir(spark, "page-archives")
    write_archives(read(spark, tables, "pages"), folder)
    return read_archives(spark, folder)


def document_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Length buckets with the least padding, and token-budget batches inside them."""
    return pack(read(spark, tables, "documents"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Documents whose whole text is a known licence or licence notice."""
    return find_licenses(read(spark, tables, "documents"), known_licenses(spark))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Importance of every document for a clean corpus, and whether the resampled corpus has it."""
    return fit_sampler(read(spark, tables, "documents"), read(spark, tables, "labels")).decisions()


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode(read(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how near they are."""
    compared = with_next(read(spark, tables, "documents"))
    return compared.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = read(spark, tables, "documents")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return find(docs, fit_field(docs)).select(
        "doc_id", *[F.expr(f"size(filter(spans, s -> s.plain and s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.expr(listed.format("filter(spans, s -> s.plain)")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))


def vector_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Links, component and survivor of every embedding at a cosine of 0.9."""
    return near_vectors(read(spark, tables, "embeddings"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Component of every document among those that share three quarters of their five-word shingles."""
    return near_copies(read(spark, tables, "documents"))


def document_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return cut_repeated(read(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_middles(spark: SparkSession, tables: str) -> DataFrame:
    """Fill-in-the-middle form of every document, and digests of its output and of the text restored from it."""
    made = fill_in_middle(read(spark, tables, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(), 256).alias("restored_sha256"))


def document_shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that an earlier one holds."""
    return cut_shared_passages(read(spark, tables, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
