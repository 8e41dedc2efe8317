"""End-to-end jobs: text inputs in, text outputs out."""

from __future__ import annotations

import pytest

from tributary.plans import access_log, corpus, graph, itemsets, orders
from tributary.sources.text import read_text


def _write(path, name, text):
    folder = path / name
    folder.mkdir()
    (folder / "part-0.txt").write_text(text)
    return str(folder)


def _lines(spark, folder):
    return [r.value for r in read_text(spark, folder).collect()]


def test_url_count_job_orders_and_refuses(spark, tmp_path):
    # Made-up log lines.
    log = _write(tmp_path, "log", 'a "GET /x HTTP/1.0" 200\nb "GET /y HTTP/1.1" 200\nc "GET /y HTTP/1.1" 404\njunk\n')
    out = str(tmp_path / "out")
    access_log.url_count_job(spark, log, out)
    assert _lines(spark, out) == ["(/y,2)", "(/x,1)"]
    with pytest.raises(Exception):
        access_log.url_count_job(spark, log, out)


def test_order_price_job_reads_tbl(spark, tmp_path):
    orders_tbl = _write(tmp_path, "orders", "1|5|F|1.0|1996-01-01|p|c|0|x|\n2|5|O|1.0|1996-01-01|p|c|0|x|\n")
    lines_tbl = _write(
        tmp_path,
        "lines",
        "1|1|1|1|1|20.00|0.0|0.0|N|O|1996-01-02|1996-01-02|1996-01-02|NONE|AIR|y|\n"
        "1|1|1|2|1|30.50|0.0|0.0|N|O|1996-12-31|1996-12-31|1996-12-31|NONE|AIR|y|\n"
        "2|1|1|1|1|40.00|0.0|0.0|N|O|1996-06-01|1996-06-01|1996-06-01|NONE|AIR|y|\n",
    )
    out = str(tmp_path / "out")
    orders.order_price_job(spark, orders_tbl, lines_tbl, out, "F", "1996-01-01", "1996-12-31")
    assert _lines(spark, out) == ["(1, 50.5)"]
    with pytest.raises(Exception):
        orders.order_price_job(spark, orders_tbl, lines_tbl, out)


def test_apriori_job_writes_both_reports(spark, tmp_path):
    rows = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2], 4: [1, 3], 5: [2, 3, 4], 6: [5]}
    tsv = _write(tmp_path, "baskets", "".join(f"{b}\t{i}\n" for b, items in rows.items() for i in items))
    out = str(tmp_path / "report")
    itemsets.apriori_job(spark, tsv, out, support=0.3, max_size=2, parallelism=3)
    sets = _lines(spark, f"{out}.txt")
    rules = _lines(spark, f"{out}_assoc.txt")
    assert sets[:3] == [f"[{i}] from  k-1 list $ with frequence 4" for i in (1, 2, 3)]
    assert sets[-1] == "[2, 3] from  k-1 list [2] with frequence 3"
    assert rules == ["[1] -> 2 with confidence 0.75", "[1] -> 3 with confidence 0.75", "[2] -> 3 with confidence 0.75"]
    itemsets.apriori_job(spark, tsv, out, support=0.3)
    assert _lines(spark, f"{out}.txt")[-1] == "[1, 2, 3] from  k-1 list [1, 2] with frequence 2"


def test_triangle_and_word_jobs(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    edges.write.parquet(str(tmp_path / "edges"))
    graph.triangles_job(spark, str(tmp_path / "edges"), str(tmp_path / "tri"))
    assert _lines(spark, str(tmp_path / "tri")) == ["(1, 2, 3)"]
    text = _write(tmp_path, "text", "Hello, hello world\n\nWORLD\n")
    corpus.word_count_job(spark, text, str(tmp_path / "wc"))
    assert sorted(_lines(spark, str(tmp_path / "wc"))) == ["1,hello", "1,hello,", "2,world"]


def test_report_jobs_replace_earlier_output(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    for job, report in ((orders.shipping_priority_job, orders.shipping_priority), (orders.returned_items_job, orders.returned_items)):
        out = str(tmp_path / job.__name__)
        job(spark, base, out)
        job(spark, base, out)
        lines = _lines(spark, out)
        assert len(lines) == report(spark, base).count() > 0
        assert {int(x.split("|")[0]) for x in lines} == {r[0] for r in report(spark, base).collect()}
