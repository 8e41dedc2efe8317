"""Order and line-item reports over delimited-extract tables.

Inputs are ``order_records``, ``line_records``, ``customer_records`` and
``nation``: text-typed dates (``yyyy-MM-dd``), repeated whole rows, and keys
that may have no partner on the other side. Every report states how repeated
rows count; unless it says otherwise, each stored row counts.

Plans are written for large tables: line items are pre-aggregated per order
key before they meet the orders (a partial aggregate on the map side, then
one shuffle on the order key that the join reuses), money is summed exactly
as decimals, and only ``nation`` (a fixed 25-row dimension) is broadcast by
hint; every other join strategy is left to adaptive execution, which
broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.dates import iso_date_literal, strict_iso_date
from tributary.functions.money import discounted, exact_sum, price
from tributary.operators.ordering import ranked_top
from tributary.sources.tables import read_table

# ---------------------------------------------------------------------------
# Order price: orders in one status, lines shipped in a date range.


def order_prices(
    orders: DataFrame,
    lines: DataFrame,
    status: str = "F",
    shipped_after: str = "1995-01-01",
    shipped_until: str = "1995-12-31",
) -> DataFrame:
    """``(orderkey, total_price)``: sum of ``l_extendedprice`` over the pairs of
    an order row in ``status`` and a line row shipped in
    ``(shipped_after, shipped_until]``. Repeated rows on either side count
    again. Malformed ship dates fail the job.
    """
    ship = strict_iso_date(F.col("l_shipdate"))
    line_sums = (
        lines.where((ship > iso_date_literal(shipped_after)) & (ship <= iso_date_literal(shipped_until)))
        .groupBy(F.col("l_orderkey").alias("orderkey"))
        .agg(F.sum(price("l_extendedprice")).alias("line_sum"))
    )
    order_copies = (
        orders.where(F.col("o_orderstatus") == status)
        .groupBy(F.col("o_orderkey").alias("orderkey"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return line_sums.join(order_copies, "orderkey").select(
        "orderkey", (F.col("line_sum") * F.col("copies")).cast("double").alias("total_price")
    )


def order_price(spark: SparkSession, base: str) -> DataFrame:
    """Order totals for status F and lines shipped during 1995."""
    return order_prices(read_table(spark, base, "order_records"), read_table(spark, base, "line_records"))


ORDER_PRICE_SQL = """
SELECT o.o_orderkey AS orderkey,
       CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) AS total_price
FROM order_records o JOIN line_records l ON o.o_orderkey = l.l_orderkey
WHERE o.o_orderstatus = 'F'
  AND CAST(l.l_shipdate AS DATE) > DATE '1995-01-01'
  AND CAST(l.l_shipdate AS DATE) <= DATE '1995-12-31'
GROUP BY o.o_orderkey
"""


def order_price_job(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    output_path: str,
    status: str = "F",
    shipped_after: str = "1995-01-01",
    shipped_until: str = "1995-12-31",
) -> None:
    """Read pipe-delimited order and line extracts (``.tbl`` layout) and write
    one ``(orderkey,total_price)`` line per order, refusing an existing output."""
    from tributary.sinks.text import WriteMode, write_text
    from tributary.sources.text import read_csv_masked

    orders = read_csv_masked(spark, orders_path, "101000000", "o_orderkey bigint, o_orderstatus string")
    lines = read_csv_masked(
        spark, lines_path, "1000010000100000", "l_orderkey bigint, l_extendedprice double, l_shipdate string"
    )
    result = order_prices(orders, lines, status, shipped_after, shipped_until)
    write_text(result, output_path, WriteMode.NO_OVERWRITE)


# ---------------------------------------------------------------------------
# Shipping priority: revenue per order for one segment around a cut-off date.


def _line_revenue_per_order(lines: DataFrame) -> DataFrame:
    """Exact discounted revenue per order key, one row per key."""
    return lines.groupBy(F.col("l_orderkey").alias("orderkey")).agg(
        F.sum(discounted("l_extendedprice", "l_discount")).alias("line_revenue")
    )


def shipping_priorities(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    segment: str = "AUTOMOBILE",
    cutoff: str = "1995-03-12",
) -> DataFrame:
    """``(orderkey, revenue, orderdate, shippriority)`` for orders of customers in
    ``segment`` placed before ``cutoff``, over their lines shipped after it."""
    day = iso_date_literal(cutoff)
    seg_customers = customers.where(F.col("c_mktsegment") == segment).select(F.col("c_custkey"))
    early_orders = orders.where(strict_iso_date(F.col("o_orderdate")) < day).select(
        F.col("o_orderkey").alias("orderkey"), "o_custkey", "o_orderdate", "o_shippriority"
    )
    late_lines = _line_revenue_per_order(lines.where(strict_iso_date(F.col("l_shipdate")) > day))
    joined = late_lines.join(early_orders, "orderkey").join(
        seg_customers, F.col("o_custkey") == F.col("c_custkey")
    )
    return joined.groupBy("orderkey", "o_orderdate", "o_shippriority").agg(
        exact_sum(F.col("line_revenue")).alias("revenue")
    ).select(
        "orderkey",
        "revenue",
        F.col("o_orderdate").alias("orderdate"),
        F.col("o_shippriority").cast("int").alias("shippriority"),
    )


def shipping_priority(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per AUTOMOBILE order placed before and shipped after 1995-03-12."""
    return shipping_priorities(
        read_table(spark, base, "customer_records"),
        read_table(spark, base, "order_records"),
        read_table(spark, base, "line_records"),
    )


def shipping_priority_job(spark: SparkSession, base: str, output_path: str) -> None:
    """Write the shipping-priority report as pipe-delimited lines, replacing earlier output."""
    from tributary.sinks.text import WriteMode, write_csv

    write_csv(shipping_priority(spark, base), output_path, field_delimiter="|", mode=WriteMode.OVERWRITE)


SHIPPING_PRIORITY_SQL = """
SELECT o.o_orderkey AS orderkey,
       CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l.l_discount AS DECIMAL(6,4)))) AS DOUBLE) AS revenue,
       o.o_orderdate AS orderdate,
       CAST(o.o_shippriority AS INTEGER) AS shippriority
FROM customer_records c
JOIN order_records o ON c.c_custkey = o.o_custkey
JOIN line_records l ON o.o_orderkey = l.l_orderkey
WHERE c.c_mktsegment = 'AUTOMOBILE'
  AND CAST(o.o_orderdate AS DATE) < DATE '1995-03-12'
  AND CAST(l.l_shipdate AS DATE) > DATE '1995-03-12'
GROUP BY o.o_orderkey, o.o_orderdate, o.o_shippriority
"""


# ---------------------------------------------------------------------------
# Returned items: revenue lost to returns, per customer and per nation.


def returned_revenue_per_customer(
    orders: DataFrame, lines: DataFrame, after: str = "1990-12-31", flag: str = "R"
) -> DataFrame:
    """``(custkey, revenue)`` as an exact decimal: the discounted price of lines
    with ``flag`` over orders placed after ``after``, per ordering customer."""
    returned = _line_revenue_per_order(lines.where(F.col("l_returnflag") == flag))
    recent = orders.where(strict_iso_date(F.col("o_orderdate")) > iso_date_literal(after)).select(
        F.col("o_orderkey").alias("orderkey"), F.col("o_custkey").alias("custkey")
    )
    return (
        returned.join(recent, "orderkey")
        .groupBy("custkey")
        .agg(F.sum("line_revenue").alias("revenue"))
    )


def returned_items_report(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, nations: DataFrame, after: str = "1990-12-31"
) -> DataFrame:
    """``(custkey, name, address, nation, acctbal, revenue)``, neither sorted nor limited."""
    per_customer = returned_revenue_per_customer(orders, lines, after)
    # nation is a fixed 25-row dimension, so broadcasting it is always safe.
    nation_names = F.broadcast(nations.select("n_nationkey", "n_name"))
    return (
        per_customer.join(customers, F.col("custkey") == F.col("c_custkey"))
        .join(nation_names, F.col("c_nationkey") == F.col("n_nationkey"))
        .select(
            "custkey",
            F.col("c_name").alias("name"),
            F.col("c_address").alias("address"),
            F.col("n_name").alias("nation"),
            F.col("c_acctbal").alias("acctbal"),
            F.col("revenue").cast("double").alias("revenue"),
        )
    )


def _returned_tables(spark: SparkSession, base: str):
    return (
        read_table(spark, base, "customer_records"),
        read_table(spark, base, "order_records"),
        read_table(spark, base, "line_records"),
        read_table(spark, base, "nation"),
    )


def returned_items(spark: SparkSession, base: str) -> DataFrame:
    """Revenue lost to returned items per customer, with name, address, nation and balance."""
    return returned_items_report(*_returned_tables(spark, base))


def returned_items_job(spark: SparkSession, base: str, output_path: str) -> None:
    """Write the returned-items report as pipe-delimited lines, replacing earlier output."""
    from tributary.sinks.text import WriteMode, write_csv

    write_csv(returned_items(spark, base), output_path, field_delimiter="|", mode=WriteMode.OVERWRITE)


_RETURNED_CTE = """
WITH contrib AS (
  SELECT o.o_custkey AS custkey,
         SUM(CAST(l.l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l.l_discount AS DECIMAL(6,4)))) AS revenue
  FROM order_records o JOIN line_records l ON o.o_orderkey = l.l_orderkey
  WHERE CAST(o.o_orderdate AS DATE) > DATE '1990-12-31' AND l.l_returnflag = 'R'
  GROUP BY o.o_custkey
)
"""

RETURNED_ITEMS_SQL = _RETURNED_CTE + """
SELECT t.custkey, c.c_name AS name, c.c_address AS address, n.n_name AS nation,
       c.c_acctbal AS acctbal, CAST(t.revenue AS DOUBLE) AS revenue
FROM contrib t
JOIN customer_records c ON c.c_custkey = t.custkey
JOIN nation n ON n.n_nationkey = c.c_nationkey
"""


def revenue_by_nation(spark: SparkSession, base: str) -> DataFrame:
    """Revenue lost to returned items, per customer nation."""
    customers, orders, lines, nations = _returned_tables(spark, base)
    per_customer = returned_revenue_per_customer(orders, lines)
    return (
        per_customer.join(customers.select("c_custkey", "c_nationkey"), F.col("custkey") == F.col("c_custkey"))
        .join(F.broadcast(nations.select("n_nationkey", "n_name")), F.col("c_nationkey") == F.col("n_nationkey"))
        .groupBy(F.col("n_name").alias("nation"))
        .agg(F.count(F.lit(1)).alias("customers"), exact_sum(F.col("revenue")).alias("revenue"))
    )


REVENUE_BY_NATION_SQL = _RETURNED_CTE + """
SELECT n.n_name AS nation, COUNT(*) AS customers, CAST(SUM(t.revenue) AS DOUBLE) AS revenue
FROM contrib t
JOIN customer_records c ON c.c_custkey = t.custkey
JOIN nation n ON n.n_nationkey = c.c_nationkey
GROUP BY n.n_name
"""


def top_returning_customers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest returned revenue, ranked."""
    report = returned_items(spark, base)
    return ranked_top(report, [F.desc("revenue"), F.asc("custkey")], k).select(
        "rank", "custkey", "name", "nation", "revenue"
    )


TOP_RETURNING_CUSTOMERS_SQL = _RETURNED_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CAST(t.revenue AS DOUBLE) DESC, t.custkey) AS INTEGER) AS rank,
       t.custkey, c.c_name AS name, n.n_name AS nation, CAST(t.revenue AS DOUBLE) AS revenue
FROM contrib t
JOIN customer_records c ON c.c_custkey = t.custkey
JOIN nation n ON n.n_nationkey = c.c_nationkey
ORDER BY rank LIMIT 10
"""


# ---------------------------------------------------------------------------
# Key reconciliation between orders, lines and customers.


def orders_without_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order rows whose key has no line item at all; repeated rows stay repeated."""
    orders = read_table(spark, base, "order_records")
    lines = read_table(spark, base, "line_records")
    line_keys = lines.select(F.col("l_orderkey").alias("o_orderkey")).distinct()
    return orders.join(line_keys, "o_orderkey", "left_anti").select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate"
    )


ORDERS_WITHOUT_LINES_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_orderdate FROM order_records o
WHERE NOT EXISTS (SELECT 1 FROM line_records l WHERE l.l_orderkey = o.o_orderkey)
"""


def order_line_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per order key on either side: order rows, line rows and line total."""
    orders = read_table(spark, base, "order_records")
    lines = read_table(spark, base, "line_records")
    order_side = orders.groupBy(F.col("o_orderkey").alias("orderkey")).agg(F.count(F.lit(1)).alias("order_rows"))
    line_side = lines.groupBy(F.col("l_orderkey").alias("orderkey")).agg(
        F.count(F.lit(1)).alias("line_rows"), F.sum(price("l_extendedprice")).alias("line_total")
    )
    return order_side.join(line_side, "orderkey", "full_outer").select(
        "orderkey",
        F.coalesce("order_rows", F.lit(0)).alias("order_rows"),
        F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
        F.col("line_total").cast("double").alias("line_total"),
    )


ORDER_LINE_COGROUP_SQL = """
WITH o AS (SELECT o_orderkey AS orderkey, COUNT(*) AS order_rows FROM order_records GROUP BY o_orderkey),
     l AS (SELECT l_orderkey AS orderkey, COUNT(*) AS line_rows,
                  SUM(CAST(l_extendedprice AS DECIMAL(18,2))) AS line_total
           FROM line_records GROUP BY l_orderkey)
SELECT COALESCE(o.orderkey, l.orderkey) AS orderkey,
       COALESCE(o.order_rows, 0) AS order_rows, COALESCE(l.line_rows, 0) AS line_rows,
       CAST(l.line_total AS DOUBLE) AS line_total
FROM o FULL OUTER JOIN l ON o.orderkey = l.orderkey
"""


def customers_with_orders(spark: SparkSession, base: str) -> DataFrame:
    """Customer records with at least one order, once each."""
    customers = read_table(spark, base, "customer_records")
    orders = read_table(spark, base, "order_records")
    ordering = orders.select(F.col("o_custkey").alias("c_custkey")).distinct()
    return customers.join(ordering, "c_custkey", "left_semi").select("c_custkey", "c_name", "c_mktsegment")


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c_custkey, c_name, c_mktsegment FROM customer_records c
WHERE EXISTS (SELECT 1 FROM order_records o WHERE o.o_custkey = c.c_custkey)
"""


# ---------------------------------------------------------------------------
# Summaries.


def order_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, distinct keys, value range and sum, and date range per order status.

    Two aggregation levels instead of a distinct aggregate: the first groups
    by (status, order key) with a map-side partial aggregate, the second rolls
    those up per status, so no row is duplicated for the distinct count.
    Dates are compared as parsed dates, whose fixed-width buffers keep both
    levels hash aggregates.
    """
    orders = read_table(spark, base, "order_records").withColumn("_day", strict_iso_date(F.col("o_orderdate")))
    per_key = orders.groupBy("o_orderstatus", "o_orderkey").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("o_totalprice").alias("lo"),
        F.max("o_totalprice").alias("hi"),
        F.sum(price("o_totalprice")).alias("total"),
        F.min("_day").alias("first"),
        F.max("_day").alias("last"),
    )
    return per_key.groupBy("o_orderstatus").agg(
        F.sum("n").alias("orders"),
        F.count(F.lit(1)).alias("distinct_orders"),
        F.min("lo").alias("min_total"),
        F.max("hi").alias("max_total"),
        exact_sum(F.col("total")).alias("sum_total"),
        F.date_format(F.min("first"), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max("last"), "yyyy-MM-dd").alias("last_date"),
    )


ORDER_STATUS_SUMMARY_SQL = """
SELECT o_orderstatus, COUNT(*) AS orders, COUNT(DISTINCT o_orderkey) AS distinct_orders,
       MIN(o_totalprice) AS min_total, MAX(o_totalprice) AS max_total,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS sum_total,
       MIN(o_orderdate) AS first_date, MAX(o_orderdate) AS last_date
FROM order_records GROUP BY o_orderstatus
"""


def global_line_stats(spark: SparkSession, base: str) -> DataFrame:
    """Totals over all line items; an empty table gives no row."""
    lines = read_table(spark, base, "line_records")
    return (
        lines.agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("l_quantity").cast("bigint").alias("quantity"),
            F.min("l_extendedprice").alias("min_price"),
            F.max("l_extendedprice").alias("max_price"),
            exact_sum(price("l_extendedprice")).alias("sum_price"),
        )
        .where(F.col("lines") > 0)
    )


GLOBAL_LINE_STATS_SQL = """
SELECT COUNT(*) AS lines, CAST(SUM(l_quantity) AS BIGINT) AS quantity,
       MIN(l_extendedprice) AS min_price, MAX(l_extendedprice) AS max_price,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) AS sum_price
FROM line_records HAVING COUNT(*) > 0
"""


def largest_order(spark: SparkSession, base: str) -> DataFrame:
    """The order with the highest total price; ties go to the smallest key."""
    orders = read_table(spark, base, "order_records")
    return (
        orders.select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")
        .orderBy(F.desc("o_totalprice"), F.asc("o_orderkey"))
        .limit(1)
    )


LARGEST_ORDER_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate FROM order_records
ORDER BY o_totalprice DESC, o_orderkey LIMIT 1
"""


def latest_order_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Per customer key on the orders, the latest order (largest key on a tie).

    A max over a struct keeps one candidate per group in the aggregation
    buffer, so even a customer holding a third of all orders is reduced on
    the map side before the shuffle.
    """
    orders = read_table(spark, base, "order_records")
    best = orders.groupBy("o_custkey").agg(
        F.max(F.struct("o_orderdate", "o_orderkey", "o_totalprice")).alias("latest")
    )
    return best.select(
        "o_custkey",
        F.col("latest.o_orderkey").alias("o_orderkey"),
        F.col("latest.o_orderdate").alias("o_orderdate"),
        F.col("latest.o_totalprice").alias("o_totalprice"),
    )


LATEST_ORDER_PER_CUSTOMER_SQL = """
SELECT o_custkey, o_orderkey, o_orderdate, o_totalprice FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC, o_orderkey DESC) AS rn
  FROM order_records) WHERE rn = 1
"""


def top_lines_per_order(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` most expensive distinct lines of every order key.

    Repeated line rows are identical, so ``dense_rank`` over (price desc, line
    number) numbers the distinct lines; the rank filter becomes a group limit
    applied before the shuffle, and the final de-duplication reuses the
    shuffle on the order key.
    """
    lines = read_table(spark, base, "line_records").select("l_orderkey", "l_linenumber", "l_extendedprice")
    w = Window.partitionBy("l_orderkey").orderBy(F.desc("l_extendedprice"), F.asc("l_linenumber"))
    ranked = lines.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)
    return ranked.dropDuplicates(["l_orderkey", "rank"]).select(
        "l_orderkey", F.col("rank").cast("int").alias("rank"), "l_linenumber", "l_extendedprice"
    )


TOP_LINES_PER_ORDER_SQL = """
SELECT l_orderkey, CAST(rank AS INTEGER) AS rank, l_linenumber, l_extendedprice FROM (
  SELECT l_orderkey, l_linenumber, l_extendedprice,
         ROW_NUMBER() OVER (PARTITION BY l_orderkey ORDER BY l_extendedprice DESC, l_linenumber) AS rank
  FROM (SELECT DISTINCT l_orderkey, l_linenumber, l_extendedprice FROM line_records))
WHERE rank <= 3
"""


def status_mode_grid(spark: SparkSession, base: str) -> DataFrame:
    """Line counts for every (order status, ship mode) pair, zeros included.

    The few order statuses are a scalar subquery exploded onto the distinct
    ship modes, so no join without a key is planned.
    """
    orders = read_table(spark, base, "order_records").where(F.col("o_orderstatus").isNotNull())
    lines = read_table(spark, base, "line_records")
    counts = (
        orders.select(F.col("o_orderkey").alias("k"), F.col("o_orderstatus").alias("status"))
        .join(lines.select(F.col("l_orderkey").alias("k"), F.col("l_shipmode").alias("shipmode")), "k")
        .groupBy(F.col("status").alias("_status"), F.col("shipmode").alias("_mode"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    statuses = orders.agg(F.collect_set("o_orderstatus")).scalar()
    modes = lines.select(F.col("l_shipmode").alias("shipmode")).distinct()
    grid = modes.withColumn("_statuses", statuses).select(F.explode("_statuses").alias("status"), "shipmode")
    return grid.join(
        counts, (F.col("status") == F.col("_status")) & F.col("shipmode").eqNullSafe(F.col("_mode")), "left"
    ).select("status", "shipmode", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


STATUS_MODE_GRID_SQL = """
WITH s AS (SELECT DISTINCT o_orderstatus AS status FROM order_records WHERE o_orderstatus IS NOT NULL),
     m AS (SELECT DISTINCT l_shipmode AS shipmode FROM line_records),
     c AS (SELECT o.o_orderstatus AS status, l.l_shipmode AS shipmode, COUNT(*) AS lines
           FROM order_records o JOIN line_records l ON o.o_orderkey = l.l_orderkey
           GROUP BY 1, 2)
SELECT s.status, m.shipmode, COALESCE(c.lines, 0) AS lines
FROM s CROSS JOIN m LEFT JOIN c ON c.status = s.status AND c.shipmode IS NOT DISTINCT FROM m.shipmode
"""


def distinct_line_rows(spark: SparkSession, base: str) -> DataFrame:
    """Line items with repeated rows removed, comparing all columns."""
    return read_table(spark, base, "line_records").distinct()


DISTINCT_LINE_ROWS_SQL = "SELECT DISTINCT * FROM line_records"


# ---------------------------------------------------------------------------
# Dated events and time series.


def daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Orders placed and lines shipped per day, from one union of dated events."""
    orders = read_table(spark, base, "order_records")
    lines = read_table(spark, base, "line_records")
    events = orders.select(strict_iso_date(F.col("o_orderdate")).alias("day"), F.lit("order").alias("kind")).unionByName(
        lines.select(strict_iso_date(F.col("l_shipdate")).alias("day"), F.lit("ship").alias("kind"))
    )
    return events.where(F.col("day").isNotNull()).groupBy("day", "kind").agg(F.count(F.lit(1)).alias("events"))


DAILY_ACTIVITY_SQL = """
SELECT day, kind, COUNT(*) AS events FROM (
  SELECT CAST(o_orderdate AS DATE) AS day, 'order' AS kind FROM order_records
  UNION ALL
  SELECT CAST(l_shipdate AS DATE) AS day, 'ship' AS kind FROM line_records)
WHERE day IS NOT NULL GROUP BY day, kind
"""


def monthly_shipped_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Shipped lines, quantity and exact discounted revenue per month of shipping."""
    lines = read_table(spark, base, "line_records").where(F.col("l_shipdate").isNotNull())
    return lines.groupBy(F.trunc(strict_iso_date(F.col("l_shipdate")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("l_quantity").cast("bigint").alias("quantity"),
        exact_sum(discounted("l_extendedprice", "l_discount")).alias("revenue"),
    )


MONTHLY_SHIPPED_REVENUE_SQL = """
SELECT CAST(date_trunc('month', CAST(l_shipdate AS DATE)) AS DATE) AS month, COUNT(*) AS lines,
       CAST(SUM(l_quantity) AS BIGINT) AS quantity,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(6,4)))) AS DOUBLE) AS revenue
FROM line_records WHERE l_shipdate IS NOT NULL GROUP BY 1
"""


def late_deliveries_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Lines, late lines (received after the committed date) and their share, per ship mode."""
    lines = read_table(spark, base, "line_records")
    late = (strict_iso_date(F.col("l_receiptdate")) > strict_iso_date(F.col("l_commitdate"))).cast("int")
    return (
        lines.groupBy(F.col("l_shipmode").alias("shipmode"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(late).cast("bigint").alias("late"))
        .withColumn("late_share", F.col("late") / F.col("lines"))
    )


LATE_DELIVERIES_BY_MODE_SQL = """
SELECT l_shipmode AS shipmode, COUNT(*) AS lines,
       CAST(SUM(CASE WHEN CAST(l_receiptdate AS DATE) > CAST(l_commitdate AS DATE) THEN 1 ELSE 0 END) AS BIGINT) AS late,
       SUM(CASE WHEN CAST(l_receiptdate AS DATE) > CAST(l_commitdate AS DATE) THEN 1 ELSE 0 END) / COUNT(*) AS late_share
FROM line_records GROUP BY l_shipmode
"""


def segment_revenue_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders and exact discounted revenue per market segment and order year."""
    customers = read_table(spark, base, "customer_records").select("c_custkey", "c_mktsegment")
    orders = read_table(spark, base, "order_records").select(
        F.col("o_orderkey").alias("orderkey"), "o_custkey", "o_orderdate"
    )
    lines = _line_revenue_per_order(read_table(spark, base, "line_records"))
    per_order = (
        lines.join(orders, "orderkey")
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .groupBy(
            F.col("c_mktsegment").alias("segment"),
            F.year(strict_iso_date(F.col("o_orderdate"))).alias("year"),
            "orderkey",
        )
        .agg(F.sum("line_revenue").alias("revenue"))
    )
    return per_order.groupBy("segment", "year").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("revenue")).alias("revenue")
    )


SEGMENT_REVENUE_BY_YEAR_SQL = """
SELECT c.c_mktsegment AS segment, CAST(year(CAST(o.o_orderdate AS DATE)) AS INTEGER) AS year,
       COUNT(DISTINCT o.o_orderkey) AS orders,
       CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l.l_discount AS DECIMAL(6,4)))) AS DOUBLE) AS revenue
FROM order_records o
JOIN line_records l ON o.o_orderkey = l.l_orderkey
JOIN customer_records c ON c.c_custkey = o.o_custkey
GROUP BY 1, 2
"""
