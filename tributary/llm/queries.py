"""The training-data operators applied to a folder of tables.

Every function takes ``(spark, base)``, reads ``<base>/<name>.parquet`` and
returns one row per document, page, piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import language, mixing, near_duplicates, packing, repeated_passages, rule_ensemble, source_divergence, toxicity, vector_search
from tributary.llm.common import held_out, saved
from tributary.llm.hard_negatives import hard_negatives
from tributary.llm.signature_trees import jaccard_components
from tributary.llm.url_rules import SPAM_WORDS, host_rule, judge_urls, word_rule
from tributary.llm.voting_rules import filter_by_votes
from tributary.sources.tables import read_table

#: A document is called positive from this score on.
THRESHOLD = 0.7

HOST_RULES = [
    host_rule("com", "/", "allow"),
    host_rule("example.com", "/en/", "block"),
    host_rule("www.example.com", "/en/", "allow"),
    host_rule("net", "/es/", "block"),
    host_rule("net", "/fr/", "block"),
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _labels(spark: SparkSession, base: str, label: str) -> DataFrame:
    """``doc_id`` and its 0/1 label, once per document."""
    return read_table(spark, base, "labels").where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias(label))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labelled documents."""
    fold = held_out("doc_id", 3, 1)
    docs = read_table(spark, base, "documents").select("doc_id", "text", fold.alias("held_out"))
    insults, score = toxicity.fit_toxicity(docs, _labels(spark, base, "toxic").where(~fold), "toxic")
    scored = toxicity.clause_features(docs, insults, "doc_id", "held_out").withColumn("score", score)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "worst", "total")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's host, path and verdict. ``rule`` names host rules; ``word`` the pattern that decided otherwise."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    judged = judge_urls(pages, [*HOST_RULES, *map(word_rule, SPAM_WORDS)])
    by_host = F.col("rank") == 1
    return judged.select("page_id", "host", "path", F.when(by_host, F.col("rule")).alias("rule"), "verdict", F.when(~by_host, F.col("rule")).alias("word"))


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents that name one."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang", held_out("doc_id", 5, 0).alias("held_out"))
    model = language.fit_language(language.training_spans(docs.where("not held_out")))
    return language.identify_language(docs, model, "doc_id", "held_out").drop("recognised")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality, learned from three quarters of the labelled documents."""
    docs = read_table(spark, base, "documents")
    rows = saved(rule_ensemble.quality_features(docs), "quality-features").withColumn("held_out", held_out("doc_id", 4, 2))
    model = rule_ensemble.fit_rules(rows.where("not held_out").join(_labels(spark, base, "quality"), "doc_id"), "quality")
    scored = rows.withColumn("score", model.score())
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document once passages of 400 bytes found elsewhere are removed.

    ``shares_passage`` also marks documents with over 50 words in a row that another one holds, which may be under 400 bytes.
    """
    return repeated_passages.without_repeats(read_table(spark, base, "documents"), words=51)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"), tokenizer_file())


def vote_filter(spark: SparkSession, base: str) -> DataFrame:
    """Text counts of every document, and whether the weighed votes of the quality rules keep it."""
    return filter_by_votes(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's near-duplicate component by two-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, base, "documents"), width=2)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", vector_search.quantized(F.col("embedding")).alias("codes"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in an order that holds the target weights of the sources."""
    mixed = mixing.mix_sources(read_table(spark, base, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "block", "release", "deadline", "slot", "place")


def diverging_sources(spark: SparkSession, base: str) -> DataFrame:
    """How far every source's word use lies from the other sources of its language, and the 50 terms that set it apart."""
    return source_divergence.source_divergence(read_table(spark, base, "documents"))


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """For every fiftieth vector and its five best matches of the same label, three vectors of other labels that score a little less.

    Every seventh vector is given the next label, as a stand-in for mislabelled rows.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    codes = vector_search.quantized(F.col("embedding"))
    vectors = read_table(spark, base, "embeddings").select("vec_id", label.alias("label"), codes.alias("codes"))
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def jaccard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's component by three-word shingles at a similarity of 0.9."""
    return jaccard_components(read_table(spark, base, "documents"))
