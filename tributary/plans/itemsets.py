"""Frequent itemsets and association rules over point-of-sale baskets.

Input is long: ``(basket_id, item)`` rows, with repeated rows and null items.
Rules of counting (kept from the mined reports this replaces):

* ``n`` is the number of baskets with at least one non-null item, and an
  itemset is frequent when its frequency is at least ``t = n * support``,
  compared as an unrounded double.
* A single item's frequency counts **rows**, so a repeated ``(basket, item)``
  row counts twice; an itemset of two or more items counts **baskets**.
* Rules: every frequent itemset ``S`` of size two or more gives exactly one
  rule, ``S`` without its largest item implies that item, with confidence
  ``(f(S) / n) / (f(antecedent) / n)``.

How it runs. Mining is level-wise (Agrawal and Srikant, VLDB 1994) over
vertical lists (Zaki, TKDE 2000): every frequent itemset has the list of its
baskets, as one bitmap for each chunk of up to 32,768 numbered baskets. A
candidate's list is the intersection of the lists of the two itemsets it was
generated from, so its count needs neither the baskets nor its other items
again, and a basket of any size is one bit. Pairs are counted before that from
the baskets themselves, so only pairs that occur cost anything. Pruned
candidates are counted only on request. Counts are checkpointed reliably at
every level; only level sizes reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.format import item_list
from tributary.operators.aggregates import collect_chunks
from tributary.operators.joins import broadcast_if_small
from tributary.session import checkpoint_root
from tributary.sources.tables import read_table

ITEMSET_SCHEMA = "items array<int>, frequency bigint, level int"


@dataclass
class MiningResult:
    """Frequent itemsets (``items, frequency, level``), candidates
    (``items, level, kept, frequency``) and the basket count ``n``."""

    itemsets: DataFrame
    candidates: DataFrame
    n: int
    threshold: float


def basket_count(lines: DataFrame) -> int:
    """Baskets holding at least one non-null item."""
    return lines.where(F.col("item").isNotNull()).select("basket_id").distinct().count()


def generate_candidates(frequent: DataFrame) -> DataFrame:
    """Join step: two frequent k-itemsets that agree on their first k-1 items
    and differ in the last give one (k+1)-candidate; ``level`` is k+1."""
    a = frequent.select(
        F.col("level").alias("k"),
        F.slice("items", 1, F.col("level") - 1).alias("prefix"),
        F.element_at("items", -1).alias("a_last"),
        F.col("items").alias("a_items"),
    )
    b = frequent.select(
        F.col("level").alias("k"),
        F.slice("items", 1, F.col("level") - 1).alias("prefix"),
        F.element_at("items", -1).alias("b_last"),
    )
    joined = a.join(b, ["k", "prefix"]).where(F.col("a_last") < F.col("b_last"))
    return joined.select(
        F.array_append("a_items", F.col("b_last")).alias("items"), (F.col("k") + 1).cast("int").alias("level")
    )


def prune_candidates(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Prune step: add ``kept``, true when every k-subset of the candidate is a
    frequent k-itemset. Subsets are exploded and matched by a join, never
    tested on the driver."""
    subsets = candidates.select(
        "items",
        "level",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("level") - 1),
                lambda drop: F.filter(F.col("items"), lambda _x, j: j != drop),
            )
        ).alias("subset"),
    )
    known = frequent.select(F.col("items").alias("subset"), F.lit(1).alias("_hit"))
    matched = subsets.join(broadcast_if_small(known), "subset", "left")
    return matched.groupBy("items", "level").agg(
        (F.count("_hit") == F.first("level")).alias("kept")
    )


def _item_rows(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("item").isNotNull()).select("basket_id", F.col("item").cast("int").alias("item"))


def basket_places(items: DataFrame, baskets: int, chunk_baskets: int = 16_384) -> DataFrame:
    """``chunk, place, item`` of distinct ``(basket_id, item)`` rows: every basket gets a place of its own in a chunk.

    Baskets are dealt over chunks by hash and numbered there, so no task sees
    more than some ``chunk_baskets`` of them. A chunk that gets more than a
    bitmap's 32,768 places continues in another one.
    """
    chunks = max(1, -(-baskets // chunk_baskets))
    dealt = items.distinct().withColumn("_chunk", F.pmod(F.xxhash64("basket_id"), F.lit(chunks)))
    number = (F.dense_rank().over(Window.partitionBy("_chunk").orderBy("basket_id")) - 1).cast("long")
    return dealt.withColumn("_number", number).select(
        (F.col("_chunk") + chunks * F.floor(F.col("_number") / 32_768)).alias("chunk"), (F.col("_number") % 32_768).alias("place"), "item"
    )


def basket_lists(places: DataFrame) -> DataFrame:
    """``items, chunk, list``: the baskets of every single item, as bitmaps."""
    lists = places.groupBy("item", "chunk").agg(F.bitmap_construct_agg("place").alias("list"))
    return lists.select(F.array("item").alias("items"), "chunk", "list")


def intersected_lists(candidates: DataFrame, lists: DataFrame) -> DataFrame:
    """``items, chunk, list`` of every candidate, from the lists of the two itemsets that it joins.

    These agree in all but the last item: one lacks the candidate's last item, the other the last but one.
    """
    head = F.slice("items", 1, F.size("items") - 2)
    parents = F.array(F.concat(head, F.slice("items", -2, 1)), F.concat(head, F.slice("items", -1, 1)))
    parts = candidates.select(F.col("items").alias("_items"), F.explode(parents).alias("items"))
    met = parts.join(lists, "items").groupBy("_items", "chunk").agg(F.bitmap_and_agg("list").alias("list"), F.count(F.lit(1)).alias("_parents"))
    return met.where("_parents = 2").select(F.col("_items").alias("items"), "chunk", "list")


def occurring_pairs(places: DataFrame) -> DataFrame:
    """``items, frequency`` of every pair of items that some basket holds."""
    a, b = places.alias("a"), places.alias("b")
    together = a.join(b, ["chunk", "place"]).where(F.col("a.item") < F.col("b.item"))
    counts = together.groupBy(F.col("a.item").alias("_a"), F.col("b.item").alias("_b")).agg(F.count(F.lit(1)).alias("frequency"))
    return counts.select(F.array("_a", "_b").alias("items"), "frequency")


def mine(
    lines: DataFrame,
    support: float = 0.05,
    max_size: int | None = None,
    distinct_items: bool = False,
    count_pruned: bool = False,
) -> MiningResult:
    """All frequent itemsets up to ``max_size`` items (no limit by default),
    with the candidates of every level and their basket counts.

    ``distinct_items`` counts single items by basket instead of by row.
    Pruned candidates have a count only with ``count_pruned``, else null.
    Empty input gives no itemsets.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    items = _item_rows(lines)
    n = basket_count(lines)
    threshold = n * support
    empty_sets = spark.createDataFrame([], ITEMSET_SCHEMA)
    empty_cands = spark.createDataFrame([], "items array<int>, level int, kept boolean, frequency bigint")
    if n == 0 or (max_size is not None and max_size < 1):
        return MiningResult(empty_sets, empty_cands, n, threshold)

    single_source = items.distinct() if distinct_items else items
    singles = single_source.groupBy("item").agg(F.count(F.lit(1)).alias("frequency")).where(F.col("frequency") >= F.lit(threshold))
    level_sets = singles.select(F.array("item").alias("items"), "frequency", F.lit(1).alias("level")).checkpoint(eager=True)
    itemsets, candidates = level_sets, empty_cands
    if max_size == 1 or level_sets.isEmpty():
        return MiningResult(itemsets, candidates, n, threshold)

    frequent_items = level_sets.select(F.element_at("items", 1).alias("item"))
    places = basket_places(items.join(broadcast_if_small(frequent_items), "item", "left_semi"), n).checkpoint(eager=True)
    # Lists are only cached: what a lost executor held is intersected again from the places.
    lists = basket_lists(places)
    level = 1
    while (max_size is None or level < max_size) and (level == 1 or not level_sets.isEmpty()):
        generated = generate_candidates(level_sets)
        held = None
        if level == 1:
            found, counts = generated.withColumn("kept", F.lit(True)), occurring_pairs(places)
        else:
            found = prune_candidates(generated, level_sets).persist()
            if level == 2:
                lists = intersected_lists(level_sets, lists)
            held = intersected_lists(found if count_pruned else found.where("kept"), lists).persist()
            counts = held.groupBy("items").agg(F.sum(F.bitmap_count("list")).alias("frequency"))
        frequency = F.coalesce("frequency", F.lit(0))
        counted = found.join(counts, "items", "left").select(
            "items", "level", "kept", (frequency if count_pruned else F.when(F.col("kept"), frequency)).alias("frequency")
        ).checkpoint(eager=True)
        if held is not None:
            found.unpersist()
            lists.unpersist()
            lists = held
        level += 1
        level_sets = counted.where(F.col("kept") & (F.col("frequency") >= F.lit(threshold))).select("items", "frequency", F.lit(level).alias("level"))
        itemsets, candidates = itemsets.unionByName(level_sets), candidates.unionByName(counted)
    lists.unpersist()
    return MiningResult(itemsets, candidates, n, threshold)


def rules_from(itemsets: DataFrame, n: int) -> DataFrame:
    """One rule per frequent itemset of size two or more: prefix implies last item."""
    big = itemsets.where(F.col("level") >= 2).select(
        F.slice("items", 1, F.col("level") - 1).alias("antecedent"),
        F.element_at("items", -1).alias("consequent"),
        F.col("frequency").alias("f_set"),
        "level",
    )
    prefixes = itemsets.select(F.col("items").alias("antecedent"), F.col("frequency").alias("f_ant"))
    nn = F.lit(float(n))
    return big.join(prefixes, "antecedent").select(
        "antecedent",
        "consequent",
        ((F.col("f_set") / nn) / (F.col("f_ant") / nn)).alias("confidence"),
        F.col("level").cast("int").alias("level"),
    )


def _baskets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "basket_lines")


def frequent_itemsets(spark: SparkSession, base: str, support: float = 0.05, max_size: int | None = None) -> DataFrame:
    """Every itemset bought together in at least ``support`` of the baskets."""
    return mine(_baskets(spark, base), support, max_size).itemsets.select("items", "frequency", "level")


def association_rules(spark: SparkSession, base: str, support: float = 0.05, max_size: int | None = None) -> DataFrame:
    """One prefix rule per frequent itemset of two or more items."""
    result = mine(_baskets(spark, base), support, max_size)
    return rules_from(result.itemsets, result.n)


def candidate_pruning(spark: SparkSession, base: str, support: float = 0.05) -> DataFrame:
    """Next-size candidates of every level, marked kept when all their subsets are frequent."""
    return mine(_baskets(spark, base), support).candidates.select("items", "level", "kept")


def candidate_frequencies(spark: SparkSession, base: str, support: float = 0.05) -> DataFrame:
    """Basket counts of every generated candidate, zero included."""
    return mine(_baskets(spark, base), support, count_pruned=True).candidates.select("items", "level", "frequency")


# ---------------------------------------------------------------------------
# Text reports.


@F.pandas_udf(T.StringType())
def shortest_decimal(values: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back as the same double, in
    positional notation with at least one digit after the point."""
    return values.map(lambda v: None if pd.isna(v) else np.format_float_positional(float(v), unique=True, trim="0"))


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """``<items> from  k-1 list <parent> with frequence <f>``, by level then items."""
    parent = F.when(F.col("level") == 1, F.lit("$")).otherwise(item_list(F.slice("items", 1, F.col("level") - 1)))
    line = F.concat(
        item_list(F.col("items")), F.lit(" from  k-1 list "), parent,
        F.lit(" with frequence "), F.col("frequency").cast("string"),
    )
    return itemsets.select(F.lit("itemsets").alias("report"), "level", line.alias("line"), "items").orderBy(
        "level", "items"
    )


def rule_lines(rules: DataFrame) -> DataFrame:
    """``<antecedent> -> <consequent> with confidence <c>``, by level, antecedent, consequent."""
    line = F.concat(
        item_list(F.col("antecedent")), F.lit(" -> "), F.col("consequent").cast("string"),
        F.lit(" with confidence "), shortest_decimal(F.col("confidence")),
    )
    return rules.select(F.lit("rules").alias("report"), "level", line.alias("line"), "antecedent", "consequent").orderBy(
        "level", "antecedent", "consequent"
    )


def apriori_mining(spark: SparkSession, base: str, support: float = 0.05, max_size: int | None = None) -> DataFrame:
    """Both reports' lines: ``(report, level, line)``."""
    result = mine(_baskets(spark, base), support, max_size)
    sets = itemset_lines(result.itemsets).select("report", "level", "line")
    rules = rule_lines(rules_from(result.itemsets, result.n)).select("report", "level", "line")
    return sets.unionByName(rules)


def apriori_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    support: float = 0.05,
    max_size: int | None = None,
    parallelism: int | None = None,
) -> None:
    """Mine tab-separated ``basket<TAB>item`` text and write ``<output>.txt``
    (itemsets) and ``<output>_assoc.txt`` (rules), replacing earlier reports.

    Both reports come from one mining result, persisted while they are written.
    """
    from tributary.sinks.text import WriteMode, multi_sink
    from tributary.sources.text import read_csv

    lines = read_csv(spark, input_path, "basket_id bigint, item int", field_delimiter="\t")
    if parallelism:
        lines = lines.repartition(parallelism, "basket_id")
    result = mine(lines, support, max_size)

    def write(frame: DataFrame, path: str) -> None:
        frame.coalesce(1).select("line").write.mode(WriteMode.OVERWRITE.value).text(path)

    multi_sink(
        result.itemsets,
        [
            lambda sets: write(itemset_lines(sets), f"{output}.txt"),
            lambda sets: write(rule_lines(rules_from(sets, result.n)), f"{output}_assoc.txt"),
        ],
    )


# ---------------------------------------------------------------------------
# Basket statistics and pair counts.


def basket_size_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How many baskets hold each number of distinct non-null items (0 included)."""
    sizes = (
        _baskets(spark, base).select("basket_id", "item").distinct()
        .groupBy("basket_id").agg(F.count("item").cast("int").alias("size"))
    )
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("baskets"))


BASKET_SIZE_HISTOGRAM_SQL = """
SELECT CAST(size AS INTEGER) AS size, COUNT(*) AS baskets FROM (
  SELECT basket_id, COUNT(DISTINCT item) AS size FROM basket_lines GROUP BY basket_id)
GROUP BY size
"""


def item_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Baskets holding both items, for every pair ever bought together.

    Co-occurrences come from a self-join of distinct (basket, item) rows on
    the basket; adaptive execution splits a skewed basket across tasks, and
    counts are combined per pair on the map side.
    """
    pairs = _item_rows(_baskets(spark, base)).distinct()
    a, b = pairs.alias("a"), pairs.alias("b")
    together = a.join(b, "basket_id").where(F.col("a.item") < F.col("b.item"))
    return together.groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")).agg(
        F.count(F.lit(1)).alias("baskets")
    )


ITEM_PAIR_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT basket_id, item FROM basket_lines WHERE item IS NOT NULL)
SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS baskets
FROM p a JOIN p b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY 1, 2
"""


def approx_frequent_itemsets(
    spark: SparkSession,
    base: str,
    support: float = 0.05,
    max_size: int = 3,
    sample_baskets: int = 200_000,
    seed: int = 17,
) -> DataFrame:
    """Itemsets up to ``max_size`` with their support, estimated from a basket sample.

    Single items are counted over all rows, since a basket may repeat an item
    without limit. Larger itemsets are mined in whole baskets, sampled by a
    hash of their id at rate ``min(1, sample_baskets / n)``. By Hoeffding's
    bound, 200,000 baskets put each support within 0.005 of the exact value
    with probability above 0.9999, however many baskets there are.
    """
    lines = _baskets(spark, base)
    n = basket_count(lines)
    singles = _item_rows(lines).groupBy("item").agg((F.count(F.lit(1)) / F.lit(float(n))).alias("support"))
    singles = singles.where(F.col("support") >= support).select(F.array("item").alias("items"), F.lit(1).alias("level"), "support")
    chance = F.pmod(F.xxhash64(F.col("basket_id"), F.lit(seed)), F.lit(2**53)) / F.lit(float(2**53))
    sample = mine(lines.where(chance < F.lit(min(1.0, sample_baskets / max(n, 1)))), support, max_size)
    larger = sample.itemsets.where("level > 1").select(
        "items", F.col("level").cast("int").alias("level"), (F.col("frequency") / F.lit(float(sample.n))).alias("support")
    )
    return singles.unionByName(larger)


# ---------------------------------------------------------------------------
# The mining steps one at a time.


def baskets(spark: SparkSession, base: str) -> DataFrame:
    """The items of every basket in sorted lists of at most 1,000, numbered from 0; repeated items are kept, null items left out."""
    lists = collect_chunks(_item_rows(_baskets(spark, base)), "basket_id", "item")
    return lists.select("basket_id", "chunk", item_list("items").alias("items"))


BASKETS_SQL = """
WITH n AS (SELECT basket_id, item, (ROW_NUMBER() OVER (PARTITION BY basket_id ORDER BY item) - 1) // 1000 AS chunk
           FROM basket_lines WHERE item IS NOT NULL)
SELECT basket_id, chunk, '[' || array_to_string(list_sort(list(item)), ', ') || ']' AS items FROM n GROUP BY 1, 2
"""


def basket_stats(spark: SparkSession, base: str, support: float = 0.05) -> DataFrame:
    """Basket count, largest basket (items with repeats) and absolute support threshold, in one pass."""
    sizes = _item_rows(_baskets(spark, base)).groupBy("basket_id").agg(F.count(F.lit(1)).alias("size"))
    stats = sizes.agg(F.count(F.lit(1)).alias("baskets"), F.max("size").alias("max_basket_size"))
    return stats.where(F.col("baskets") > 0).withColumn("threshold", F.col("baskets") * F.lit(support))


BASKET_STATS_SQL = """
SELECT COUNT(*) AS baskets, MAX(size) AS max_basket_size, COUNT(*) * 0.05 AS threshold
FROM (SELECT basket_id, COUNT(*) AS size FROM basket_lines WHERE item IS NOT NULL GROUP BY 1) HAVING COUNT(*) > 0
"""


def frequent_items(spark: SparkSession, base: str, support: float = 0.05) -> DataFrame:
    """Single items whose row count reaches the threshold."""
    lines = _item_rows(_baskets(spark, base))
    t = basket_count(_baskets(spark, base)) * support
    counts = lines.groupBy("item").agg(F.count(F.lit(1)).alias("frequency"))
    return counts.where(F.col("frequency") >= F.lit(t))


FREQUENT_ITEMS_SQL = """
SELECT item, COUNT(*) AS frequency FROM basket_lines WHERE item IS NOT NULL GROUP BY item
HAVING COUNT(*) >= (SELECT COUNT(DISTINCT basket_id) FROM basket_lines WHERE item IS NOT NULL) * 0.05
"""


def candidate_generation(spark: SparkSession, base: str, support: float = 0.05) -> DataFrame:
    """Join step over the frequent itemsets of every level: the next-size candidates."""
    result = mine(_baskets(spark, base), support)
    return generate_candidates(result.itemsets)


def support_count(spark: SparkSession, base: str, support: float = 0.05) -> DataFrame:
    """Candidates whose basket count reaches the threshold: the frequent itemsets of size two or more."""
    result = mine(_baskets(spark, base), support)
    return result.candidates.where(F.col("kept") & (F.col("frequency") >= F.lit(result.threshold))).select(
        "items", "frequency", "level"
    )


def _report_read_back(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    from tributary.session import work_path

    folder = work_path(spark, name)
    lines.coalesce(1).select("line").write.mode("overwrite").text(folder)
    return spark.read.text(folder).select(F.col("value").alias("line"))


def itemset_report(spark: SparkSession, base: str, support: float = 0.05) -> DataFrame:
    """The itemset report written to a text folder and read back."""
    result = mine(_baskets(spark, base), support)
    return _report_read_back(spark, itemset_lines(result.itemsets), "itemset-report")


def rule_report(spark: SparkSession, base: str, support: float = 0.05) -> DataFrame:
    """The rule report written to a text folder and read back."""
    result = mine(_baskets(spark, base), support)
    return _report_read_back(spark, rule_lines(rules_from(result.itemsets, result.n)), "rule-report")
