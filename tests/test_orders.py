from __future__ import annotations

from tests.conftest import rows_of
from tributary.plans import orders as Q

ORDERS = (
    "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate string, "
    "o_orderpriority string, o_clerk string, o_shippriority int, o_comment string"
)
LINES = (
    "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity long, l_extendedprice double, "
    "l_discount double, l_tax double, l_returnflag string, l_linestatus string, l_shipdate string, "
    "l_commitdate string, l_receiptdate string, l_shipinstruct string, l_shipmode string, l_comment string"
)


def order(key, status, date="1995-01-01", cust=1, price=1.0):
    return (key, cust, status, price, date, "1-URGENT", "c", 0, "x")


def line(key, num, price, ship, flag="N", mode="AIR", disc=0.0):
    return (key, 1, 1, num, 1, price, disc, 0.0, flag, "O", ship, ship, ship, "NONE", mode, "y")


def test_order_price_bounds(spark):
    orders = spark.createDataFrame([order(1, "F"), order(2, "O"), order(3, "F"), order(1, "F")], ORDERS)
    lines = spark.createDataFrame(
        [line(1, 1, 10.0, "1996-01-01"), line(1, 2, 20.0, "1996-01-02"), line(1, 3, 30.5, "1996-12-31"),
         line(2, 1, 40.0, "1996-06-01"), line(3, 1, 50.0, "1997-01-01"), line(3, 2, 5.0, None)],
        LINES,
    )
    got = Q.order_prices(orders, lines, "F", "1996-01-01", "1996-12-31")
    # Order 1 is stored twice, so each of its lines is paired twice.
    assert rows_of(got) == [(1, 101.0)]
    assert Q.order_prices(orders, lines, "F", "1996-12-31", "1996-01-01").count() == 0


def test_malformed_ship_date_fails(spark):
    orders = spark.createDataFrame([order(1, "F")], ORDERS)
    lines = spark.createDataFrame([line(1, 1, 10.0, "1996-13-01")], LINES)
    try:
        Q.order_prices(orders, lines, "F", "1996-01-01", "1996-12-31").collect()
    except Exception as err:
        assert "malformed date" in str(err)
    else:
        raise AssertionError("a malformed date must fail the job")


def test_top_lines_and_grid(spark, tables):
    lines = [line(1, 1, 5.0, "1995-01-01"), line(1, 1, 5.0, "1995-01-01"), line(1, 2, 9.0, "1995-01-01", mode="SHIP"),
             line(1, 3, 9.0, "1995-01-01"), line(1, 4, 1.0, "1995-01-01"), line(2, 1, 3.0, "1995-01-01")]
    base = tables(order_records=([order(1, "F"), order(2, None), order(3, "O")], ORDERS), line_records=(lines, LINES))
    assert rows_of(Q.top_lines_per_order(spark, base)) == [(1, 1, 2, 9.0), (1, 2, 3, 9.0), (1, 3, 1, 5.0), (2, 1, 1, 3.0)]
    grid = rows_of(Q.status_mode_grid(spark, base))
    assert grid == [("F", "AIR", 4), ("F", "SHIP", 1), ("O", "AIR", 0), ("O", "SHIP", 0)]
    assert rows_of(Q.orders_without_lines(spark, base), "o_orderkey") == [(3,)]
    cogroup = {r.orderkey: (r.order_rows, r.line_rows) for r in Q.order_line_cogroup(spark, base).collect()}
    assert cogroup == {1: (1, 5), 2: (1, 1), 3: (1, 0)}
    summary = {r.o_orderstatus: r.orders for r in Q.order_status_summary(spark, base).collect()}
    assert summary == {"F": 1, None: 1, "O": 1}


def test_empty_lines_give_no_stats_row(spark, tables):
    base = tables(line_records=([], LINES))
    assert Q.global_line_stats(spark, base).count() == 0
