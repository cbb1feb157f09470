"""Each source format round-trips small files the tests write."""

from __future__ import annotations

import io
import json
import os

import pandas as pd
import pytest

from tillstar.plans.stores import merged_ranges, refresh_stores_from_api
from tillstar.sources.csv import read_product_catalog
from tillstar.sources.jdbc import write_table
from tillstar.sources.json_doc import read_json_table
from tillstar.sources.pdf import read_pdf_tables
from tillstar.sources.releases import Releases
from tillstar.sources.rest import count_stores, land_store_responses
from tillstar.sources.sinks import replace_table, retired_copies
from tillstar.sources.storage import to_hadoop_uri


def test_hadoop_uri_mapping():
    assert to_hadoop_uri("s3://b/k.csv") == "s3a://b/k.csv"
    assert to_hadoop_uri("https://b.s3.eu-west-1.amazonaws.com/d/k.json") == "s3a://b/d/k.json"
    assert to_hadoop_uri("https://s3.eu-west-1.amazonaws.com/b/k.json") == "s3a://b/k.json"
    assert to_hadoop_uri("/local/path") == "/local/path"


def test_product_csv_with_blank_header_and_multiline_cells(spark, scratch):
    path = os.path.join(scratch, "products.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(',product_name,product_price,weight,category,EAN,date_added,uuid,removed,product_code\n'
                 '0,"Tea, green\nlarge",£1.50,100g,food,1,2019-10-05,u0,Removed,P-0\n'
                 '1,Größe M,NULL,5kg,diy,2,2019-10-05,u1,Still_available,P-1\n')
    rows = read_product_catalog(spark, path).orderBy("_c0").collect()
    assert [r["_c0"] for r in rows] == [0, 1]
    assert rows[0]["product_name"] == "Tea, green\nlarge" and rows[1]["product_name"] == "Größe M"
    assert rows[1]["product_price"] == "NULL"


@pytest.mark.parametrize("layout", ["records", "columns", "lists"])
def test_json_layouts(spark, scratch, layout):
    cols = ["timestamp", "month", "date_uuid"]
    data = [("10:00:00", "7", "a"), ("11:00:00", "8", "b")]
    if layout == "records":
        doc = [dict(zip(cols, r)) for r in data]
    elif layout == "columns":
        doc = {c: {str(i): r[j] for i, r in enumerate(data)} for j, c in enumerate(cols)}
    else:
        doc = {c: [r[j] for r in data] for j, c in enumerate(cols)}
    for name in ("one.json", "two.json"):
        with open(os.path.join(scratch, name), "w") as fh:
            json.dump(doc, fh)
    rows = sorted(tuple(r) for r in read_json_table(spark, scratch, layout, cols).collect())
    assert rows == sorted(data * 2)


# A made-up page format standing in for PDF bytes: pages separated by form
# feeds, each page a CSV table with its own header.
def page_extractor(content: bytes):
    text = content.decode("utf-8")
    if not text.startswith("%FAKE-PDF"):
        raise ValueError("not a PDF")
    return [pd.read_csv(io.StringIO(page), dtype=str) for page in text[len("%FAKE-PDF\n"):].split("\f")]


def test_pdf_pages_align_by_name(spark, scratch):
    with open(os.path.join(scratch, "cards_0.pdf"), "w") as fh:
        fh.write("%FAKE-PDF\ncard_number,expiry_date\n1,01/25\n2,02/25\f"
                 "expiry_date,card_number,extra\n03/25,3,x\n")
    cols = ["card_number", "expiry_date", "card_provider"]
    rows = sorted(tuple(r) for r in read_pdf_tables(spark, scratch, page_extractor, cols).collect())
    assert rows == [("1", "01/25", None, "cards_0.pdf", 1), ("2", "02/25", None, "cards_0.pdf", 1),
                    ("3", "03/25", None, "cards_0.pdf", 2)]
    with open(os.path.join(scratch, "broken.pdf"), "w") as fh:
        fh.write("garbage")
    assert len(read_pdf_tables(spark, scratch, page_extractor, cols, skip_unreadable=True)
               .collect()) == 3
    with pytest.raises(Exception):
        read_pdf_tables(spark, scratch, page_extractor, cols).collect()


def test_rest_landing_retries_skips_404_and_resumes(spark, scratch):
    api = os.path.join(scratch, "api")
    os.makedirs(api)
    with open(os.path.join(api, "count.json"), "w") as fh:
        json.dump({"number_stores": 5}, fh)
    for i in (0, 1, 2, 4):
        with open(os.path.join(api, f"{i}.json"), "w") as fh:
            json.dump({"index": i, "store_code": f"S-{i}"}, fh)
    with open(os.path.join(api, "2.fail"), "w") as fh:
        fh.write("2")          # fails twice, then answers
    transport = "fake_store_api:get"
    assert count_stores(f"file-api://{api}/count", {}, transport) == 5
    landing = os.path.join(scratch, "landing")
    n = land_store_responses(spark, f"file-api://{api}/store/{{store_id}}", landing, 0, 5,
                             num_partitions=2, retries=3, transport=transport)
    assert n == 5
    landed = {(r["store_id"], r["status"]) for r in spark.read.parquet(landing).collect()}
    assert landed == {(0, 200), (1, 200), (2, 200), (3, 404), (4, 200)}
    assert land_store_responses(spark, f"file-api://{api}/store/{{store_id}}", landing, 0, 6,
                                transport=transport) == 1


def test_replace_table_keeps_old_copy_and_never_partial(spark, scratch):
    target = os.path.join(scratch, "t")
    replace_table(spark.range(3), target)
    replace_table(spark.range(5), target)
    assert spark.read.parquet(target).count() == 5
    assert len(retired_copies(spark, target)) == 1
    bad = spark.range(3).selectExpr("raise_error('boom') AS id")
    with pytest.raises(Exception):
        replace_table(bad, target)
    assert spark.read.parquet(target).count() == 5


def test_jdbc_refuses_to_overwrite_its_source(spark):
    with pytest.raises(ValueError):
        write_table(spark.range(1), "jdbc:postgresql://db/x", "orders_table",
                    source=("jdbc:postgresql://db/x", "ORDERS_TABLE"))


@pytest.mark.parametrize("layout, text", [("records", '[{"a": "1"}, {"a": '), ("columns", '{"a": {"0": "1", '), ("lists", '{"a": ["1", ')])
def test_truncated_json_document_raises(spark, scratch, layout, text):
    """The documents are cut off on purpose."""
    path = os.path.join(scratch, "cut.json")
    with open(path, "w") as f:
        f.write(text)
    with pytest.raises(Exception):
        read_json_table(spark, path, layout, ["a"]).collect()


def test_one_job_refreshes_the_store_dimension(spark, scratch):
    def serve(name, content):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(content)

    def refresh():
        rows = refresh_stores_from_api(spark, {0: f"file-api://{scratch}/count"}, f"file-api://{scratch}/store/{{store_id}}",
                                       f"{scratch}/landed", f"{scratch}/warehouse", "fake_store_api:get", retries=1, backoff=0.0)
        return {r.store_id: (r.store_code, r.calls) for r in rows.collect()}

    for n in range(4):  # made up for the test
        serve(f"{n}.json", json.dumps({"index": n, "store_code": f"S-{n}", "country_code": "GB"}))
    serve("1.fail", "1")
    serve("count.json", '{"number_stores": 2}')
    assert refresh() == {0: ("S-0", 1), 1: ("S-1", 2)}
    # Landed stores aren't called again, and an outage leaves the old dimension.
    serve("0.json", json.dumps({"index": 0, "store_code": "changed", "country_code": "GB"}))
    serve("3.fail", "2")
    serve("count.json", '{"number_stores": 4}')
    with pytest.raises(RuntimeError):
        refresh()
    assert Releases(spark, f"{scratch}/warehouse").read("dim_store_details").count() == 2
    assert refresh() == {0: ("S-0", 1), 1: ("S-1", 2), 2: ("S-2", 1), 3: ("S-3", 3)}


def test_overlapping_ranges_are_merged():
    assert merged_ranges([(5, 9), (0, 3), (2, 4), (7, 8), (9, 9), (12, 12), (9, 10)]) == [(0, 4), (5, 10)]
