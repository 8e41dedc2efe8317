"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import language, mixing, near_duplicates, packing, repeated_passages
from tributary.llm.common import saved
from tributary.llm.queries import tokenizer_file
from tributary.sources.tables import read_table

#: Bytes of a shared passage: fifty words seldom have fewer.
PASSAGE = 200


def _bundled(docs: DataFrame) -> DataFrame:
    """``doc_id, text, source`` and all other columns in one, where their names cannot clash with an operator's."""
    own = ("doc_id", "text", "source")
    return docs.select(*own, F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in own]).alias("_others"))


def _unbundled(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again; ``n_chars`` follows the text."""
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "source": F.col("source"), "n_chars": text_length}
    return rows.select(*[(own[c] if c in own else F.col("_others")[c]).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts whose words are recognised in known languages, one or several; texts without letters go.

    Where no document names its language, all texts with letters stay.
    """
    model = language.fit_language(language.training_spans(docs))
    rows = _bundled(docs)
    return _unbundled(language.identify_language(rows, model, *rows.columns).where("recognised >= 0.5"), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group, and one row of every id. Rows without an id stay unless their text repeats."""
    gone = near_duplicates.near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    left = docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
    named = left.withColumn("_row", F.coalesce(F.col("doc_id"), F.xxhash64("text")))
    return named.dropDuplicates(["_row"]).select(*docs.columns)


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of fifty words or so that occur elsewhere; documents with nothing left go."""
    cut = repeated_passages.without_repeats(_bundled(docs), PASSAGE, keep=("source", "_others"))
    return _unbundled(cut.where("n_removed = 0 OR trim(kept_text) <> ''").withColumnRenamed("kept_text", "text"), docs)


def in_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that every stretch of the output holds the sources at their target weights."""
    return _unbundled(mixing.mix_sources(_bundled(docs)).orderBy("slot", "place"), docs)


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens, which follow the order of the documents."""
    return packing.pack_in_order(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("shared_passages", without_shared_passages),
    ("source_mix", in_target_mix),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
