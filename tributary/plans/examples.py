"""Worked examples: every general operator applied to the shipped tables.

Each function takes ``(spark, base)`` and returns a lazy DataFrame computed
with one operator of ``tributary.operators`` (or a source, sink or column
function) over real inputs, so the operator's cost grows with the data like
any job's. Where an operator's output depends on placement or order, the
example returns a property of it that does not (row counts, positions
compared with a total order), as noted in its docstring.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.accesslog import request_url
from tributary.functions.dates import strict_iso_date
from tributary.functions.format import item_list, stringify
from tributary.functions.text import contains_all, split_words
from tributary.operators import aggregates as agg
from tributary.operators import joins as J
from tributary.operators import ordering as O
from tributary.operators import partitioning as P
from tributary.operators import transforms as X
from tributary.operators import udfs as U
from tributary.operators.iteration import iterate_delta
from tributary.session import checkpoint_root, work_path
from tributary.sinks.text import WriteMode, multi_sink, print_rows, write_csv, write_formatted_text, write_text
from tributary.sources.tables import read_table
from tributary.sources.text import from_elements, generate_sequence, read_text


def _lines(spark, base):
    return read_table(spark, base, "line_records")


def _orders(spark, base):
    return read_table(spark, base, "order_records")


# ---------------------------------------------------------------------------
# Sources and sinks.

# Descriptions of the return flags of line items.
RETURN_FLAG_NAMES = [("R", "returned"), ("A", "accepted"), ("N", "none")]


def lines_per_return_flag(spark: SparkSession, base: str) -> DataFrame:
    """Line counts per return flag, named from a literal lookup table built with ``from_elements``."""
    names = from_elements(spark, RETURN_FLAG_NAMES, "l_returnflag string, flag_name string")
    counts = _lines(spark, base).groupBy("l_returnflag").agg(F.count(F.lit(1)).alias("lines"))
    return counts.join(F.broadcast(names), "l_returnflag", "left").select("l_returnflag", "flag_name", "lines")


LINES_PER_RETURN_FLAG_SQL = """
SELECT l.l_returnflag, CASE l.l_returnflag WHEN 'R' THEN 'returned' WHEN 'A' THEN 'accepted' WHEN 'N' THEN 'none' END AS flag_name,
       COUNT(*) AS lines FROM line_records l GROUP BY l.l_returnflag
"""


def lines_per_line_number(spark: SparkSession, base: str) -> DataFrame:
    """Line counts for every line number from 1 to the largest, zeros included (``generate_sequence``)."""
    lines = _lines(spark, base)
    top = lines.agg(F.max("l_linenumber")).first()[0] or 0
    numbers = generate_sequence(spark, 1, int(top)).select(F.col("value").cast("int").alias("l_linenumber"))
    counts = lines.groupBy("l_linenumber").agg(F.count(F.lit(1)).alias("lines"))
    return numbers.join(counts, "l_linenumber", "left").select(
        "l_linenumber", F.coalesce("lines", F.lit(0)).alias("lines")
    )


LINES_PER_LINE_NUMBER_SQL = """
SELECT CAST(s.n AS INTEGER) AS l_linenumber, COUNT(l.l_orderkey) AS lines
FROM (SELECT unnest(generate_series(1, (SELECT MAX(l_linenumber) FROM line_records))) AS n) s
LEFT JOIN line_records l ON l.l_linenumber = s.n GROUP BY s.n
"""


def _written_back(spark: SparkSession, folder: str) -> DataFrame:
    return read_text(spark, folder).select(F.col("value").alias("line"))


def order_status_text(spark: SparkSession, base: str) -> DataFrame:
    """``(key, status)`` tuples of the orders written with ``write_text`` and read back."""
    folder = work_path(spark, "orders-text")
    write_text(_orders(spark, base).select("o_orderkey", "o_orderstatus"), folder)
    return _written_back(spark, folder)


ORDER_STATUS_TEXT_SQL = """
SELECT '(' || o_orderkey || ', ' || COALESCE(o_orderstatus, 'None') || ')' AS line FROM order_records
"""


def rank_lines_csv(spark: SparkSession, base: str) -> DataFrame:
    """Rank rows written with ``write_csv`` (pipe-delimited, nulls empty) and read back."""
    folder = work_path(spark, "ranks-csv")
    write_csv(read_table(spark, base, "web_ranks"), folder, field_delimiter="|")
    return _written_back(spark, folder)


RANK_LINES_CSV_SQL = """
SELECT rank || '|' || url || '|' || COALESCE(CAST(avg_duration AS VARCHAR), '') AS line FROM web_ranks
"""


def order_sentences(spark: SparkSession, base: str) -> DataFrame:
    """One formatted sentence per order, written with ``write_formatted_text`` and read back."""
    folder = work_path(spark, "order-sentences")
    orders = _orders(spark, base)
    write_formatted_text(
        orders, folder, F.format_string("order %d of customer %d placed on %s", "o_orderkey", "o_custkey", "o_orderdate")
    )
    return _written_back(spark, folder)


ORDER_SENTENCES_SQL = """
SELECT printf('order %d of customer %d placed on %s', o_orderkey, o_custkey, o_orderdate) AS line FROM order_records
"""


def overwrite_twice(spark: SparkSession, base: str) -> DataFrame:
    """Write modes: a refused second write leaves the first, an overwrite replaces it.

    Returns the lines finally stored, which equal one write of the ranks.
    """
    folder = work_path(spark, "write-modes")
    ranks = read_table(spark, base, "web_ranks").select("url")
    write_text(ranks, folder, WriteMode.NO_OVERWRITE)
    try:
        write_text(ranks, folder, WriteMode.NO_OVERWRITE)
        raise RuntimeError("a second write without overwrite must be refused")
    except Exception as err:  # the refusal is the expected outcome
        if "must be refused" in str(err):
            raise
    write_text(ranks, folder, WriteMode.OVERWRITE)
    return _written_back(spark, folder)


OVERWRITE_TWICE_SQL = "SELECT url AS line FROM web_ranks"


def printed_top_orders(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` largest orders rendered and printed; returns the printed lines."""
    top = _orders(spark, base).select("o_orderkey", "o_totalprice").orderBy(
        F.desc("o_totalprice"), "o_orderkey"
    )
    lines = print_rows(top, limit=n)
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "pos int, line string")


def status_files(spark: SparkSession, base: str) -> DataFrame:
    """Two sinks fed from one persisted result: finished and open orders, read back with their file tag."""
    orders = _orders(spark, base).select("o_orderkey", "o_orderstatus")
    done, open_ = work_path(spark, "finished-orders"), work_path(spark, "open-orders")
    multi_sink(
        orders,
        [
            lambda df: write_text(df.where(F.col("o_orderstatus") == "F").select("o_orderkey"), done),
            lambda df: write_text(df.where(F.col("o_orderstatus") == "O").select("o_orderkey"), open_),
        ],
    )
    return _written_back(spark, done).select(F.lit("F").alias("file"), "line").unionByName(
        _written_back(spark, open_).select(F.lit("O").alias("file"), "line")
    )


STATUS_FILES_SQL = """
SELECT o_orderstatus AS file, CAST(o_orderkey AS VARCHAR) AS line FROM order_records WHERE o_orderstatus IN ('F', 'O')
"""

# ---------------------------------------------------------------------------
# Element-wise transforms.


def line_revenue(spark: SparkSession, base: str) -> DataFrame:
    """``map``: one (order, line, discounted price) row per line item."""
    return X.map_rows(
        _lines(spark, base),
        l_orderkey=F.col("l_orderkey"),
        l_linenumber=F.col("l_linenumber"),
        revenue=F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount")),
    )


LINE_REVENUE_SQL = "SELECT l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) AS revenue FROM line_records"


def comment_words(spark: SparkSession, base: str) -> DataFrame:
    """``flat_map``: one row per space-separated piece of every order comment."""
    orders = _orders(spark, base)
    return X.flat_map(orders, F.split("o_comment", " ", -1), keep=("o_orderkey",)).withColumnRenamed("value", "word")


COMMENT_WORDS_SQL = "SELECT o_orderkey, unnest(string_split(o_comment, ' ')) AS word FROM order_records"


def returned_lines(spark: SparkSession, base: str) -> DataFrame:
    """``filter``: line items with return flag R."""
    return X.filter_rows(_lines(spark, base), F.col("l_returnflag") == "R").select("l_orderkey", "l_linenumber")


RETURNED_LINES_SQL = "SELECT l_orderkey, l_linenumber FROM line_records WHERE l_returnflag = 'R'"


def projected_lines(spark: SparkSession, base: str) -> DataFrame:
    """``project``: fields 0, 3 and 0 again of the line items, by position."""
    return X.project(_lines(spark, base), 0, 3, 0)


PROJECTED_LINES_SQL = "SELECT l_orderkey, l_linenumber, l_orderkey FROM line_records"


def _gross_value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield pd.DataFrame({"l_orderkey": b["l_orderkey"], "gross": b["l_extendedprice"] * (1 + b["l_tax"])})


def gross_values(spark: SparkSession, base: str) -> DataFrame:
    """``map_partition``: price with tax, computed per partition over Arrow batches."""
    lines = _lines(spark, base).select("l_orderkey", "l_extendedprice", "l_tax")
    return X.map_partition(lines, _gross_value, "l_orderkey long, gross double")


GROSS_VALUES_SQL = "SELECT l_orderkey, l_extendedprice * (1 + l_tax) AS gross FROM line_records"

# ---------------------------------------------------------------------------
# Joins.


def _order_keys(spark, base):
    return _orders(spark, base).select("o_orderkey", "o_orderstatus", "o_orderdate")


def _line_keys(spark, base):
    return _lines(spark, base).select("l_orderkey", "l_linenumber", "l_extendedprice")


def order_line_pairs(spark: SparkSession, base: str) -> DataFrame:
    """``join``: (order, line) pairs on the order key, flattened from the pair structs."""
    pairs = J.join(_order_keys(spark, base), _line_keys(spark, base), ["o_orderkey"], ["l_orderkey"])
    return pairs.select("left.o_orderkey", "left.o_orderstatus", "right.l_linenumber", "right.l_extendedprice")


ORDER_LINE_PAIRS_SQL = """
SELECT o.o_orderkey, o.o_orderstatus, l.l_linenumber, l.l_extendedprice
FROM order_records o JOIN line_records l ON o.o_orderkey = l.l_orderkey
"""


def order_line_values(spark: SparkSession, base: str) -> DataFrame:
    """``join_using``: one computed row (key, order date, price) per matching pair."""
    return J.join_using(
        _order_keys(spark, base),
        _line_keys(spark, base),
        ["o_orderkey"],
        ["l_orderkey"],
        lambda o, l: [o["o_orderkey"], o["o_orderdate"], l["l_extendedprice"]],
    )


ORDER_LINE_VALUES_SQL = """
SELECT o.o_orderkey, o.o_orderdate, l.l_extendedprice FROM order_records o JOIN line_records l ON o.o_orderkey = l.l_orderkey
"""


def order_line_projection(spark: SparkSession, base: str) -> DataFrame:
    """``join_project``: fields 0 and 2 of the order, then field 1 of the line, in call order."""
    return J.join_project(
        _order_keys(spark, base), _line_keys(spark, base), ["o_orderkey"], ["l_orderkey"],
        [("first", 0), ("first", 2), ("second", 1)],
    )


ORDER_LINE_PROJECTION_SQL = """
SELECT o.o_orderkey, o.o_orderdate, l.l_linenumber FROM order_records o JOIN line_records l ON o.o_orderkey = l.l_orderkey
"""


def customer_nations(spark: SparkSession, base: str) -> DataFrame:
    """``join_with_tiny``: customers with their nation; the nation side is measured and broadcast."""
    customers = read_table(spark, base, "customer_records").select("c_custkey", "c_nationkey")
    nations = read_table(spark, base, "nation").select("n_nationkey", "n_name")
    pairs = J.join_with_tiny(customers, nations, ["c_nationkey"], ["n_nationkey"])
    return pairs.select("left.c_custkey", "right.n_name")


CUSTOMER_NATIONS_SQL = """
SELECT c.c_custkey, n.n_name FROM customer_records c JOIN nation n ON c.c_nationkey = n.n_nationkey
"""


def open_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """``join_with_huge``: pending orders (status P, few) against all line items."""
    pending = _orders(spark, base).where(F.col("o_orderstatus") == "P").select("o_orderkey")
    pairs = J.join_with_huge(pending, _line_keys(spark, base), ["o_orderkey"], ["l_orderkey"])
    return pairs.select("left.o_orderkey", "right.l_linenumber")


OPEN_ORDER_LINES_SQL = """
SELECT o.o_orderkey, l.l_linenumber FROM order_records o JOIN line_records l ON o.o_orderkey = l.l_orderkey
WHERE o.o_orderstatus = 'P'
"""


def consecutive_lines(spark: SparkSession, base: str) -> DataFrame:
    """``self_join``: each distinct line paired with the next line number of its order."""
    lines = _line_keys(spark, base).distinct()
    pairs = J.self_join(lines, ["l_orderkey"], lambda a, b: a("l_linenumber") + 1 == b("l_linenumber"))
    return pairs.select(
        "left.l_orderkey",
        F.col("left.l_linenumber").alias("first_line"),
        F.col("right.l_linenumber").alias("next_line"),
        (F.col("right.l_extendedprice") - F.col("left.l_extendedprice")).alias("price_change"),
    )


CONSECUTIVE_LINES_SQL = """
WITH d AS (SELECT DISTINCT l_orderkey, l_linenumber, l_extendedprice FROM line_records)
SELECT a.l_orderkey, a.l_linenumber AS first_line, b.l_linenumber AS next_line,
       b.l_extendedprice - a.l_extendedprice AS price_change
FROM d a JOIN d b ON a.l_orderkey = b.l_orderkey AND a.l_linenumber + 1 = b.l_linenumber
"""


def order_line_groups(spark: SparkSession, base: str) -> DataFrame:
    """``co_group``: per order key on either side, order rows and line rows (0 when absent)."""
    grouped = J.co_group(
        _orders(spark, base), _lines(spark, base), ["o_orderkey"], ["l_orderkey"],
        [F.count(F.lit(1)).alias("order_rows")], [F.count(F.lit(1)).alias("line_rows")],
    )
    return grouped.select(
        F.col("key0").alias("orderkey"),
        F.coalesce("order_rows", F.lit(0)).alias("order_rows"),
        F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
    )


ORDER_LINE_GROUPS_SQL = """
WITH o AS (SELECT o_orderkey AS k, COUNT(*) AS n FROM order_records GROUP BY 1),
     l AS (SELECT l_orderkey AS k, COUNT(*) AS n FROM line_records GROUP BY 1)
SELECT COALESCE(o.k, l.k) AS orderkey, COALESCE(o.n, 0) AS order_rows, COALESCE(l.n, 0) AS line_rows
FROM o FULL OUTER JOIN l ON o.k = l.k
"""


def unmatched_lines(spark: SparkSession, base: str) -> DataFrame:
    """``anti_join``: line items whose order has no record; repeats stay repeated."""
    return J.anti_join(_line_keys(spark, base), _orders(spark, base), ["l_orderkey"], ["o_orderkey"])


UNMATCHED_LINES_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice FROM line_records l
WHERE NOT EXISTS (SELECT 1 FROM order_records o WHERE o.o_orderkey = l.l_orderkey)
"""


def matched_orders(spark: SparkSession, base: str) -> DataFrame:
    """``semi_join``: order rows that have at least one line item, each once."""
    return J.semi_join(_order_keys(spark, base), _lines(spark, base), ["o_orderkey"], ["l_orderkey"])


MATCHED_ORDERS_SQL = """
SELECT o_orderkey, o_orderstatus, o_orderdate FROM order_records o
WHERE EXISTS (SELECT 1 FROM line_records l WHERE l.l_orderkey = o.o_orderkey)
"""


def baskets_with_popular_pairs(spark: SparkSession, base: str, share: float = 0.02) -> DataFrame:
    """``containment_join``: baskets holding each item pair that at least a
    ``share`` of all baskets hold. Items in fewer baskets are left out first."""
    baskets = read_table(spark, base, "basket_lines")
    items = baskets.where(F.col("item").isNotNull()).select("basket_id", "item").distinct()
    least = F.lit(share * items.select("basket_id").distinct().count())
    common = items.join(items.groupBy("item").count().where(F.col("count") >= least).select("item"), "item")
    a, b = common.alias("a"), common.alias("b")
    pairs = (
        a.join(b, "basket_id").where(F.col("a.item") < F.col("b.item"))
        .groupBy(F.array("a.item", "b.item").alias("items")).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least).select("items")
    )
    held = J.containment_join(pairs, baskets)
    return held.select(item_list(F.col("items")).alias("items"), "basket_id")


BASKETS_WITH_POPULAR_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT basket_id, item FROM basket_lines WHERE item IS NOT NULL),
     pairs AS (SELECT a.item AS i, b.item AS j FROM p a JOIN p b ON a.basket_id = b.basket_id AND a.item < b.item
               GROUP BY 1, 2 HAVING COUNT(*) >= 0.02 * (SELECT COUNT(DISTINCT basket_id) FROM p))
SELECT '[' || pairs.i || ', ' || pairs.j || ']' AS items, a.basket_id
FROM pairs JOIN p a ON a.item = pairs.i JOIN p b ON b.basket_id = a.basket_id AND b.item = pairs.j
"""

# ---------------------------------------------------------------------------
# Aggregations.


def lines_per_flag_and_status(spark: SparkSession, base: str) -> DataFrame:
    """``group_by``: line counts per (return flag, line status)."""
    return agg.group_by(_lines(spark, base), "l_returnflag", "l_linestatus").agg(F.count(F.lit(1)).alias("lines"))


LINES_PER_FLAG_AND_STATUS_SQL = "SELECT l_returnflag, l_linestatus, COUNT(*) AS lines FROM line_records GROUP BY 1, 2"


def lines_per_ship_year(spark: SparkSession, base: str) -> DataFrame:
    """``group_by`` on a computed key: line counts per ship year."""
    year = F.year(strict_iso_date(F.col("l_shipdate"))).alias("ship_year")
    return agg.group_by(_lines(spark, base), year).agg(F.count(F.lit(1)).alias("lines"))


LINES_PER_SHIP_YEAR_SQL = "SELECT year(CAST(l_shipdate AS DATE)) AS ship_year, COUNT(*) AS lines FROM line_records GROUP BY 1"


def quantity_per_mode(spark: SparkSession, base: str) -> DataFrame:
    """``group_sum``: total quantity per ship mode."""
    return agg.aggregate(_lines(spark, base).select("l_shipmode", "l_quantity"), ["l_shipmode"], [(agg.SUM, "l_quantity")])


QUANTITY_PER_MODE_SQL = "SELECT l_shipmode, SUM(l_quantity) AS sum_l_quantity FROM line_records GROUP BY 1"


def cheapest_per_mode(spark: SparkSession, base: str) -> DataFrame:
    """``group_min``: smallest extended price per ship mode."""
    return agg.aggregate(_lines(spark, base).select("l_shipmode", "l_extendedprice"), ["l_shipmode"], [(agg.MIN, "l_extendedprice")])


CHEAPEST_PER_MODE_SQL = "SELECT l_shipmode, MIN(l_extendedprice) AS min_l_extendedprice FROM line_records GROUP BY 1"


def dearest_per_mode(spark: SparkSession, base: str) -> DataFrame:
    """``group_max``: largest extended price per ship mode."""
    return agg.aggregate(_lines(spark, base).select("l_shipmode", "l_extendedprice"), ["l_shipmode"], [(agg.MAX, "l_extendedprice")])


DEAREST_PER_MODE_SQL = "SELECT l_shipmode, MAX(l_extendedprice) AS max_l_extendedprice FROM line_records GROUP BY 1"


def quantity_totals(spark: SparkSession, base: str) -> DataFrame:
    """``global_aggregate``: sum, min and max quantity over all lines; no row when empty."""
    return agg.global_aggregate(_lines(spark, base), [(agg.SUM, "l_quantity"), (agg.MIN, "l_quantity"), (agg.MAX, "l_quantity")])


QUANTITY_TOTALS_SQL = """
SELECT SUM(l_quantity) AS sum_l_quantity, MIN(l_quantity) AS min_l_quantity, MAX(l_quantity) AS max_l_quantity
FROM line_records HAVING COUNT(*) > 0
"""


def flag_summary(spark: SparkSession, base: str) -> DataFrame:
    """``multi_aggregate``: per return flag, total quantity and top price in one
    pass, with the ship mode carried from the flag's first line (by order key, line number)."""
    lines = _lines(spark, base).select("l_returnflag", "l_quantity", "l_extendedprice", "l_shipmode", "l_orderkey", "l_linenumber")
    out = agg.aggregate(
        lines.select("l_returnflag", "l_quantity", "l_extendedprice", "l_shipmode", "l_orderkey", "l_linenumber"),
        ["l_returnflag"],
        [(agg.SUM, "l_quantity"), (agg.MAX, "l_extendedprice")],
        carry_order=[F.col("l_orderkey"), F.col("l_linenumber")],
    )
    return out.select("l_returnflag", "sum_l_quantity", "max_l_extendedprice", "l_shipmode")


FLAG_SUMMARY_SQL = """
SELECT l_returnflag, SUM(l_quantity) AS sum_l_quantity, MAX(l_extendedprice) AS max_l_extendedprice,
       arg_min(l_shipmode, (l_orderkey, l_linenumber)) AS l_shipmode
FROM line_records GROUP BY 1
"""


def _add_quantities(a: dict, b: dict) -> dict:
    return {"l_shipmode": a["l_shipmode"], "l_quantity": a["l_quantity"] + b["l_quantity"]}


def folded_quantity_per_mode(spark: SparkSession, base: str) -> DataFrame:
    """``group_reduce``: quantity per ship mode folded pairwise by a Python reducer."""
    lines = _lines(spark, base).select("l_shipmode", "l_quantity")
    return agg.group_reduce(lines, ["l_shipmode"], _add_quantities, "l_shipmode string, l_quantity long")


FOLDED_QUANTITY_PER_MODE_SQL = "SELECT l_shipmode, SUM(l_quantity) AS l_quantity FROM line_records GROUP BY 1"


def _add_plain(a: dict, b: dict) -> dict:
    return {"l_quantity": a["l_quantity"] + b["l_quantity"]}


def folded_quantity(spark: SparkSession, base: str) -> DataFrame:
    """``global_reduce``: total quantity folded pairwise; no row for empty input."""
    return agg.global_reduce(_lines(spark, base).select("l_quantity"), _add_plain, "l_quantity long")


FOLDED_QUANTITY_SQL = "SELECT SUM(l_quantity) AS l_quantity FROM line_records HAVING COUNT(*) > 0"


def _order_shape(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    lines, top = 0, None
    for batch in batches:
        lines += len(batch)
        batch_top = batch["l_extendedprice"].max()
        top = batch_top if top is None or batch_top > top else top
    yield pd.DataFrame({"l_orderkey": [key[0]], "lines": [lines], "top_price": [top]})


def order_shapes(spark: SparkSession, base: str) -> DataFrame:
    """``reduce_group``: per order, line count and top price from the whole group.

    The pandas function takes the group as an iterator of Arrow batches, so an
    order holding a large share of the lines is streamed, never held whole.
    """
    lines = _lines(spark, base).select("l_orderkey", "l_extendedprice")
    return agg.reduce_group(lines, ["l_orderkey"], _order_shape, "l_orderkey long, lines long, top_price double")


ORDER_SHAPES_SQL = "SELECT l_orderkey, COUNT(*) AS lines, MAX(l_extendedprice) AS top_price FROM line_records GROUP BY 1"


def _totals(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"lines": [int(pdf["lines"].sum())], "quantity": [int(pdf["quantity"].sum())]})


def _partial_totals(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"lines": [int(pdf["lines"].sum())], "quantity": [int(pdf["quantity"].sum())]})


def line_totals(spark: SparkSession, base: str) -> DataFrame:
    """``reduce_group_all``: the whole table as one group, pre-reduced per partition."""
    lines = _lines(spark, base).select(F.lit(1).cast("long").alias("lines"), F.col("l_quantity").cast("long").alias("quantity"))
    return agg.reduce_group_all(lines, _totals, "lines long, quantity long", combine=_partial_totals)


LINE_TOTALS_SQL = "SELECT COUNT(*) AS lines, SUM(l_quantity) AS quantity FROM line_records"


def flag_status_mode_combinations(spark: SparkSession, base: str) -> DataFrame:
    """``distinct``: distinct (return flag, line status, ship mode) combinations."""
    return _lines(spark, base).select("l_returnflag", "l_linestatus", "l_shipmode").distinct()


FLAG_STATUS_MODE_COMBINATIONS_SQL = "SELECT DISTINCT l_returnflag, l_linestatus, l_shipmode FROM line_records"


def first_line_per_order(spark: SparkSession, base: str) -> DataFrame:
    """``distinct_by_key``: one whole line per order, the one with the smallest line number."""
    lines = _line_keys(spark, base)
    return agg.distinct_by_key(lines, ["l_orderkey"], [F.col("l_linenumber"), F.col("l_extendedprice")])


FIRST_LINE_PER_ORDER_SQL = """
SELECT l_orderkey, MIN(l_linenumber) AS l_linenumber, arg_min(l_extendedprice, (l_linenumber, l_extendedprice)) AS l_extendedprice
FROM line_records GROUP BY 1
"""


def dearest_line(spark: SparkSession, base: str) -> DataFrame:
    """``max_by``: the line with the largest price (ties by order key, line number)."""
    return agg.max_by(_line_keys(spark, base), "l_extendedprice", [F.col("l_orderkey"), F.col("l_linenumber")])


DEAREST_LINE_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice FROM line_records
ORDER BY l_extendedprice DESC, l_orderkey, l_linenumber LIMIT 1
"""


def line_count(spark: SparkSession, base: str) -> DataFrame:
    """``count``: number of line items."""
    return agg.count(_lines(spark, base))


LINE_COUNT_SQL = "SELECT COUNT(*) AS count FROM line_records"

# ---------------------------------------------------------------------------
# Ranking, ordering and positions.


def numbered_orders(spark: SparkSession, base: str) -> DataFrame:
    """``zip_with_index``: consecutive ids from 0 for order rows in key order."""
    return O.zip_with_index(_orders(spark, base).select("o_orderkey"), "id", [F.col("o_orderkey")]).select("id", "o_orderkey")


NUMBERED_ORDERS_SQL = "SELECT ROW_NUMBER() OVER (ORDER BY o_orderkey) - 1 AS id, o_orderkey FROM order_records"


def two_lines_per_order(spark: SparkSession, base: str) -> DataFrame:
    """``group_first``: any two lines of each order; returns the kept count per order."""
    kept = O.group_first(_line_keys(spark, base), ["l_orderkey"], 2)
    return kept.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("kept"))


TWO_LINES_PER_ORDER_SQL = "SELECT l_orderkey, LEAST(2, COUNT(*)) AS kept FROM line_records GROUP BY 1"


def richest_customers_per_nation(spark: SparkSession, base: str) -> DataFrame:
    """``group_top_k``: the two customers with the largest balance in each nation."""
    customers = read_table(spark, base, "customer_records").select("c_nationkey", "c_custkey", "c_acctbal")
    return O.group_top_k(customers, ["c_nationkey"], [F.desc("c_acctbal"), F.asc("c_custkey")], 2)


RICHEST_CUSTOMERS_PER_NATION_SQL = """
SELECT * FROM (SELECT c_nationkey, c_custkey, c_acctbal,
  CAST(ROW_NUMBER() OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC, c_custkey) AS INTEGER) AS rank
  FROM customer_records) WHERE rank <= 2
"""


def largest_orders(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """``first``: the ``n`` orders with the highest total price (ties by key)."""
    return O.first(_orders(spark, base).select("o_orderkey", "o_totalprice"), n, [F.desc("o_totalprice"), F.asc("o_orderkey")])


LARGEST_ORDERS_SQL = "SELECT o_orderkey, o_totalprice FROM order_records ORDER BY o_totalprice DESC, o_orderkey LIMIT 5"


def _positions_in_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Rows of a group arrive together and in order; carry the count across batches.
    last_key, pos = None, 0
    for b in batches:
        out = []
        for key, line in zip(b["l_orderkey"], b["l_linenumber"]):
            pos = pos + 1 if key == last_key else 1
            last_key = key
            out.append((key, line, pos))
        yield pd.DataFrame(out, columns=["l_orderkey", "l_linenumber", "pos"])


def sorted_order_groups(spark: SparkSession, base: str) -> DataFrame:
    """``sort_group``: distinct lines grouped by order and sorted by price
    (descending) inside each group; returns each line's position in its group
    as read from the physical order."""
    lines = _line_keys(spark, base).distinct()
    grouped = O.sort_group(lines, ["l_orderkey"], [("l_extendedprice", O.DESCENDING), ("l_linenumber", O.ASCENDING)])
    return grouped.mapInPandas(_positions_in_groups, "l_orderkey long, l_linenumber int, pos long")


SORTED_ORDER_GROUPS_SQL = """
SELECT l_orderkey, l_linenumber, ROW_NUMBER() OVER (PARTITION BY l_orderkey ORDER BY l_extendedprice DESC, l_linenumber) AS pos
FROM (SELECT DISTINCT l_orderkey, l_linenumber, l_extendedprice FROM line_records)
"""


def _disorder(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    prev, rows, bad = None, 0, 0
    for b in batches:
        values = b["l_extendedprice"].tolist()
        for v in values:
            if prev is not None and v < prev:
                bad += 1
            prev = v
        rows += len(values)
    yield pd.DataFrame({"rows": [rows], "out_of_order": [bad]})


def partition_sort_check(spark: SparkSession, base: str) -> DataFrame:
    """``sort_partition``: rows and out-of-order neighbours (0) after sorting each partition by price."""
    lines = P.rebalance(_lines(spark, base).select("l_extendedprice"))
    sorted_parts = O.sort_partition(lines, "l_extendedprice")
    per_part = sorted_parts.mapInPandas(_disorder, "rows long, out_of_order long")
    return per_part.agg(F.sum("rows").alias("rows"), F.sum("out_of_order").alias("out_of_order"))


PARTITION_SORT_CHECK_SQL = "SELECT COUNT(*) AS rows, CAST(0 AS HUGEINT) AS out_of_order FROM line_records"


def price_order_positions(spark: SparkSession, base: str) -> DataFrame:
    """``global_sort``: lines in one total order (price descending), positions from 0."""
    lines = _line_keys(spark, base)
    ordered = O.global_sort(lines, [("l_extendedprice", O.DESCENDING), ("l_orderkey", O.ASCENDING), ("l_linenumber", O.ASCENDING)])
    return O.zip_with_index(ordered, "pos").select("pos", "l_orderkey", "l_linenumber")


PRICE_ORDER_POSITIONS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY l_extendedprice DESC, l_orderkey, l_linenumber) - 1 AS pos, l_orderkey, l_linenumber
FROM line_records
"""

# ---------------------------------------------------------------------------
# Union, distribution and iteration.


def finished_and_open_orders(spark: SparkSession, base: str) -> DataFrame:
    """``union``: finished orders followed by open ones, duplicates kept."""
    orders = _orders(spark, base).select("o_orderkey", "o_orderstatus")
    return P.union(orders.where(F.col("o_orderstatus") == "F"), orders.where(F.col("o_orderstatus") == "O"))


FINISHED_AND_OPEN_ORDERS_SQL = """
SELECT o_orderkey, o_orderstatus FROM order_records WHERE o_orderstatus = 'F'
UNION ALL SELECT o_orderkey, o_orderstatus FROM order_records WHERE o_orderstatus = 'O'
"""


def key_placement(spark: SparkSession, base: str) -> DataFrame:
    """``partition_by_hash``: per order key, its rows and the number of partitions holding them (1)."""
    parts = P.partition_by_hash(_lines(spark, base).select("l_orderkey"), ["l_orderkey"])
    placed = parts.withColumn("_partition", F.spark_partition_id())
    return placed.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("_partition").alias("partitions")
    )


KEY_PLACEMENT_SQL = "SELECT l_orderkey, COUNT(*) AS rows, 1 AS partitions FROM line_records GROUP BY 1"


def rebalanced_lines(spark: SparkSession, base: str) -> DataFrame:
    """``rebalance``: rows and total quantity, summed per partition, and whether
    no partition has more than twice the average number of rows.

    The number of partitions follows from the size of the data."""
    lines = P.rebalance(_lines(spark, base).select("l_quantity"))
    parts = lines.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("count"), F.sum("l_quantity").alias("sum"))
    return parts.agg(F.sum("count").alias("rows"), F.sum("sum").alias("quantity"), (F.max("count") <= 2 * F.avg("count")).alias("balanced"))


REBALANCED_LINES_SQL = "SELECT COUNT(*) AS rows, SUM(l_quantity) AS quantity, true AS balanced FROM line_records"


def _partitions_and_rows(df: DataFrame) -> DataFrame:
    return P.count_per_partition(df).agg(F.count(F.lit(1)).alias("partitions"), F.sum("count").alias("rows"))


def narrowed_lines(spark: SparkSession, base: str, rows_per_partition: int = 50_000) -> DataFrame:
    """``set_parallelism``: the line items on one partition for each
    ``rows_per_partition`` of them; partitions and rows."""
    lines = _lines(spark, base).select("l_orderkey")
    return _partitions_and_rows(P.set_parallelism(lines, P.partitions_for(lines, rows_per_partition)))


NARROWED_LINES_SQL = "SELECT CAST(ceil(COUNT(*) / 50000) AS BIGINT) AS partitions, COUNT(*) AS rows FROM line_records"


def partition_counts(spark: SparkSession, base: str, rows_per_partition: int = 1_000) -> DataFrame:
    """``count_per_partition``: the orders by hash on a partition for about each
    ``rows_per_partition`` of them; the number reported, empty ones included, and their total."""
    orders = _orders(spark, base).select("o_orderkey")
    return _partitions_and_rows(P.partition_by_hash(orders, ["o_orderkey"], P.partitions_for(orders, rows_per_partition)))


PARTITION_COUNTS_SQL = "SELECT CAST(ceil(COUNT(*) / 1000) AS BIGINT) AS partitions, COUNT(*) AS rows FROM order_records"


def _above_averages(lines: pd.DataFrame, sides: Mapping[str, pd.DataFrame]) -> pd.DataFrame:
    """Lines of a batch per return flag, and how many cost more than the average of their flag and of their ship mode."""
    for key, name in (("l_returnflag", "flags"), ("l_shipmode", "modes")):
        average = lines[key].map(sides[name].set_index(key)["average"])
        lines[name] = (lines["l_extendedprice"] > average).astype("int64")
    lines["lines"] = 1
    return lines.groupby("l_returnflag", as_index=False)[["lines", "flags", "modes"]].sum()


def lines_above_averages(spark: SparkSession, base: str) -> DataFrame:
    """``broadcast_set``: per return flag, the lines that cost more than the
    average of their flag, and of their ship mode. One function reads both
    tables of averages in every task."""
    lines = _lines(spark, base).select("l_returnflag", "l_shipmode", "l_extendedprice")
    average = lambda key: lines.groupBy(key).agg(F.avg("l_extendedprice").alias("average"))
    counted = U.with_side_tables(
        lines, {"flags": average("l_returnflag"), "modes": average("l_shipmode")}, _above_averages,
        "l_returnflag string, lines long, flags long, modes long",
    )
    return counted.groupBy("l_returnflag").agg(
        F.sum("lines").alias("lines"), F.sum("flags").alias("above_flag"), F.sum("modes").alias("above_mode")
    )


LINES_ABOVE_AVERAGES_SQL = """
WITH f AS (SELECT l_returnflag, AVG(l_extendedprice) AS average FROM line_records GROUP BY 1),
     m AS (SELECT l_shipmode, AVG(l_extendedprice) AS average FROM line_records GROUP BY 1)
SELECT l.l_returnflag, COUNT(*) AS lines, COUNT(*) FILTER (l_extendedprice > f.average) AS above_flag,
       COUNT(*) FILTER (l_extendedprice > m.average) AS above_mode
FROM line_records l JOIN f USING (l_returnflag) JOIN m USING (l_shipmode) GROUP BY 1
"""


def hop_distances(spark: SparkSession, base: str) -> DataFrame:
    """``iterate_delta``: breadth-first hop distance from the smallest vertex id
    over the undirected edges; each round's frontier is upserted by vertex."""
    edges = read_table(spark, base, "graph_edges").where(F.col("src") != F.col("dst"))
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    checkpoint_root(spark)
    both = both.checkpoint()
    start = both.agg(F.min("src").alias("vertex")).where(F.col("vertex").isNotNull())
    solution = start.select("vertex", F.lit(0).alias("hops"))

    def step(frontier: DataFrame, reached: DataFrame, round_no: int) -> DataFrame:
        nxt = frontier.join(both, frontier["vertex"] == both["src"]).select(F.col("dst").alias("vertex")).distinct()
        return nxt.join(reached.select("vertex"), "vertex", "left_anti").select("vertex", F.lit(round_no).alias("hops"))

    return iterate_delta(solution, solution, ["vertex"], step)


# ---------------------------------------------------------------------------
# Column functions.


def request_targets(spark: SparkSession, base: str) -> DataFrame:
    """``extract_request_url``: the request target of every log line that holds one."""
    log = read_table(spark, base, "access_log")
    return log.select("line_id", request_url(F.col("line")).alias("url")).where(F.col("url") != "")


REQUEST_TARGETS_SQL = r"""
SELECT line_id, url FROM (
  SELECT line_id, regexp_extract(line, '"[A-Za-z0-9_]+[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+?)[\t\n\x0B\f\r ]+HTTP', 1) AS url
  FROM access_log) WHERE url <> ''
"""


def words_per_line(spark: SparkSession, base: str) -> DataFrame:
    """``tokenize``: number of words of every corpus line."""
    lines = read_table(spark, base, "corpus_lines")
    return lines.select("line_id", F.size(split_words(F.col("line"))).alias("words"))


WORDS_PER_LINE_SQL = """
SELECT line_id, CAST(len(list_filter(regexp_split_to_array(line,
  '[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+'),
  lambda x: x <> '')) AS INTEGER) AS words
FROM corpus_lines
"""


def documents_with_keywords(spark: SparkSession, base: str) -> DataFrame:
    """``contains_all_keywords``: documents holding both `` the `` and `` of `` (case-sensitive)."""
    docs = read_table(spark, base, "web_docs")
    return docs.select("url", contains_all(F.col("contents"), [" the ", " of "]).alias("has_all"))


DOCUMENTS_WITH_KEYWORDS_SQL = """
SELECT url, strpos(contents, ' the ') > 0 AND strpos(contents, ' of ') > 0 AS has_all FROM web_docs
"""


def shipping_delays(spark: SparkSession, base: str) -> DataFrame:
    """``date_predicates``: per line, ship year, whether shipped before commit, and receipt on commit day."""
    lines = _lines(spark, base).where(F.col("l_shipdate").isNotNull())
    ship, commit, receipt = (strict_iso_date(F.col(c)) for c in ("l_shipdate", "l_commitdate", "l_receiptdate"))
    return lines.select(
        "l_orderkey", "l_linenumber", F.year(ship).alias("ship_year"),
        (ship < commit).alias("before_commit"), (receipt == commit).alias("on_commit_day"),
    )


SHIPPING_DELAYS_SQL = """
SELECT l_orderkey, l_linenumber, year(CAST(l_shipdate AS DATE)) AS ship_year,
       CAST(l_shipdate AS DATE) < CAST(l_commitdate AS DATE) AS before_commit,
       CAST(l_receiptdate AS DATE) = CAST(l_commitdate AS DATE) AS on_commit_day
FROM line_records WHERE l_shipdate IS NOT NULL
"""


def item_support(spark: SparkSession, base: str) -> DataFrame:
    """``arithmetic``: each item's share of baskets (rows holding it / baskets)."""
    baskets = read_table(spark, base, "basket_lines").where(F.col("item").isNotNull())
    n = baskets.select("basket_id").distinct().count()
    counts = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("item", (F.col("rows") / F.lit(float(max(n, 1)))).alias("support"))


ITEM_SUPPORT_SQL = """
SELECT item, COUNT(*) / (SELECT COUNT(DISTINCT basket_id) FROM basket_lines WHERE item IS NOT NULL) AS support
FROM basket_lines WHERE item IS NOT NULL GROUP BY item
"""


def basket_item_lists(spark: SparkSession, base: str) -> DataFrame:
    """``array_functions``: distinct items of every basket in sorted lists of at
    most 1,000; their count, the first two, and each list without its largest item."""
    items = read_table(spark, base, "basket_lines").where(F.col("item").isNotNull()).select("basket_id", "item").distinct()
    lists = agg.collect_chunks(items, "basket_id", "item")
    return lists.select(
        "basket_id",
        "chunk",
        F.size("items").alias("size"),
        item_list(F.col("items")).alias("items"),
        item_list(F.slice("items", 1, 2)).alias("first_two"),
        item_list(F.slice("items", 1, F.size("items") - 1)).alias("without_last"),
    )


BASKET_ITEM_LISTS_SQL = """
WITH d AS (SELECT DISTINCT basket_id, item FROM basket_lines WHERE item IS NOT NULL),
     n AS (SELECT *, (ROW_NUMBER() OVER (PARTITION BY basket_id ORDER BY item) - 1) // 1000 AS chunk FROM d),
     l AS (SELECT basket_id, chunk, list_sort(list(item)) AS items FROM n GROUP BY 1, 2)
SELECT basket_id, chunk, CAST(len(items) AS INTEGER) AS size,
       '[' || array_to_string(items, ', ') || ']' AS items,
       '[' || array_to_string(items[1:2], ', ') || ']' AS first_two,
       '[' || array_to_string(items[1:len(items) - 1], ', ') || ']' AS without_last
FROM l
"""


def rendered_orders(spark: SparkSession, base: str) -> DataFrame:
    """``stringify``: each order rendered as ``(key, status, price)``."""
    orders = _orders(spark, base).select("o_orderkey", "o_orderstatus", "o_shippriority")
    return orders.select(stringify(orders).alias("text"))


RENDERED_ORDERS_SQL = """
SELECT '(' || o_orderkey || ', ' || COALESCE(o_orderstatus, 'None') || ', ' || o_shippriority || ')' AS text FROM order_records
"""

# ---------------------------------------------------------------------------
# Python callables.


def _discount(price: pd.Series, discount: pd.Series) -> pd.Series:
    return price * (1 - discount)


def udf_revenue(spark: SparkSession, base: str) -> DataFrame:
    """``udf_scalar``: discounted price computed by a vectorized Python function."""
    revenue = U.scalar(_discount, T.DoubleType())
    return _lines(spark, base).select("l_orderkey", "l_linenumber", revenue("l_extendedprice", "l_discount").alias("revenue"))


UDF_REVENUE_SQL = LINE_REVENUE_SQL


class CommentWords:
    """Splits a comment into (position, word) rows."""

    def eval(self, text: str):
        if text is None:
            return
        for i, w in enumerate(text.split(" ")):
            yield i, w


def udtf_comment_words(spark: SparkSession, base: str) -> DataFrame:
    """``udf_table``: order comments split into positioned words by a table function."""
    fn = U.table(CommentWords, "pos int, word string")
    orders = _orders(spark, base).select("o_orderkey", "o_comment")
    return orders.lateralJoin(fn(F.col("o_comment").outer())).select("o_orderkey", "pos", "word")


UDTF_COMMENT_WORDS_SQL = """
SELECT o_orderkey, CAST(generate_subscripts(string_split(o_comment, ' '), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(o_comment, ' ')) AS word FROM order_records
"""


def _price_range(lines: pd.DataFrame) -> dict:
    return {"low": lines["l_extendedprice"].min(), "high": lines["l_extendedprice"].max()}


def _joint_range(ranges: pd.DataFrame) -> dict:
    return {"low": ranges["low"].min(), "high": ranges["high"].max()}


def price_spread_per_mode(spark: SparkSession, base: str) -> DataFrame:
    """``udf_aggregate``: price spread (max - min) per ship mode from a Python aggregate that merges partial ranges."""
    lines = _lines(spark, base).select("l_shipmode", "l_extendedprice")
    ranges = U.aggregate_in_parts(lines, ["l_shipmode"], _price_range, _joint_range, "l_shipmode string, low double, high double")
    return ranges.select("l_shipmode", (F.col("high") - F.col("low")).alias("spread"))


PRICE_SPREAD_PER_MODE_SQL = "SELECT l_shipmode, MAX(l_extendedprice) - MIN(l_extendedprice) AS spread FROM line_records GROUP BY 1"


def _reconcile(orders: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    key = orders["o_orderkey"].iloc[0] if len(orders) else lines["o_orderkey"].iloc[0]
    return pd.DataFrame(
        {"orderkey": [key], "order_rows": [int(orders["rows"].sum())], "line_rows": [int(lines["rows"].sum())]}
    )


def pandas_order_line_groups(spark: SparkSession, base: str) -> DataFrame:
    """``udf_co_group``: order rows and line rows per key, reconciled by pandas code over both groups.

    Each side is first counted per key by a native aggregate (combined on the
    map side), so the pandas code sees at most one row per side and key, even
    for an order holding a large share of the lines.
    """
    orders = _orders(spark, base).groupBy("o_orderkey").agg(F.count(F.lit(1)).alias("rows"))
    lines = _lines(spark, base).groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count(F.lit(1)).alias("rows"))
    return J.co_group_apply(orders, lines, ["o_orderkey"], _reconcile, "orderkey long, order_rows long, line_rows long")


# The pandas reconciliation returns what the native co-group returns.
PANDAS_ORDER_LINE_GROUPS_SQL = ORDER_LINE_GROUPS_SQL


#: Short codes of the market segments.
SEGMENT_CODES = {"AUTOMOBILE": "AU", "BUILDING": "BU", "FURNITURE": "FU", "HOUSEHOLD": "HO", "MACHINERY": "MA"}


def _segment_codes(batch: pd.DataFrame, state, partition: int) -> pd.DataFrame:
    _, codes = state
    return pd.DataFrame({"c_custkey": batch["c_custkey"], "segment": batch["c_mktsegment"].map(codes)})


def customers_with_segment_codes(spark: SparkSession, base: str) -> DataFrame:
    """``udf_with_context``: customer segments looked up in a fixed code table shipped once per executor; others are null."""
    customers = read_table(spark, base, "customer_records").select("c_custkey", "c_mktsegment")
    return U.with_context(customers, dict, _segment_codes, "c_custkey long, segment string", side=SEGMENT_CODES)


CUSTOMERS_WITH_SEGMENT_CODES_SQL = """
SELECT c_custkey, CASE WHEN c_mktsegment IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY')
                       THEN c_mktsegment[1:2] END AS segment FROM customer_records
"""
