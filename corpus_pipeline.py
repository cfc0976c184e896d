"""A training corpus from raw documents: select, remove copies, mask, and pack.

Every stage works on what the one before kept.  A stage takes the session, its
documents and the tables folder, and returns a DataFrame, which is stored before
the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.llm.jaccard_join import one_of_each
from blotter.llm.packing import pack
from blotter.llm.personal_data import fit_field, mask
from blotter.llm.repeated_strings import cut_repeated
from blotter.llm.resampling import fit_sampler
from blotter.llm.tables import read
from blotter.session import new_output_dir


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` counted anew where it is one of them."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def select_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents drawn by their importance for a clean corpus; the others go."""
    return fit_sampler(docs, read(spark, tables, "labels")).sample(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares three quarters of its five-word shingles."""
    return one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without byte strings of 200 that occur more than once; a letter cut in two becomes a replacement sign."""
    # The other columns travel as one, so that none is taken for a result.
    cleaned = cut_repeated(docs.select("text", F.struct([c for c in docs.columns if c != "text"]).alias("row")))
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    return _with_text(cleaned.select("row.*", text.alias("text")), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    return _with_text(mask(docs, fit_field(docs)), docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Length buckets and token-budget batches of the documents that are left."""
    return pack(docs)


STAGES = [
    ("quality", select_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = new_output_dir(spark, "corpus")
    docs = read(spark, tables, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
