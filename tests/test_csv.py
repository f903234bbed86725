"""CSV exports in and out, on small files made up for the tests."""

import csv

from pyspark.sql import functions as F

from tillroll.plans import full_run, jobs
from tillroll.sources import tables


def test_escapes_are_decoded_once(spark):
    cases = {
        r"S\u00e9curity": "Sécurity", r"S\\u00e9curity": r"S\u00e9curity", r"caf\xe9\tbar": "café\tbar",
        r"\U0001F600 and \ud83d\ude00": "😀 and 😀", r"it\'s 5\" \\": "it's 5\" \\", r"C:\new \q \u12": r"C:\new \q \u12",
        r"lone \ud83d half": r"lone \ud83d half", "plain é\nline": "plain é\nline", "": "", "end\\": "end\\"}
    rows = spark.createDataFrame(list(cases.items()), "raw string, expected string")
    for row in rows.withColumn("got", tables.decode_escapes(F.col("raw"))).collect():
        assert row["got"] == row["expected"], row


def test_order_export_keeps_text_and_fills_missing_columns(spark, tmp_path):
    path = tmp_path / "orders.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, lineterminator="\n")
        out.writerow(["line_id", "Name", "Company", "Lineitem quantity", "Lineitem price", "note"])
        out.writerow([1, "#1", " Acme, \"Inc\" ", 2, "9.5", "two\nlines \\ back"])
        out.writerow([2, "#2", "N/A", "x", "", "  "])
    got = tables.read_order_export_csv(spark, str(path)).orderBy("line_id")
    assert got.columns == tables.ORDER_LINES_SCHEMA.names
    first, second = got.select("company", "lineitem_quantity", "lineitem_price", "note", "discount_amount").collect()
    assert tuple(first) == (" Acme, \"Inc\" ", 2, 9.5, "two\nlines \\ back", None)
    assert tuple(second) == (None, None, None, "  ", None)


def test_exports_with_other_columns_each_keep_their_own(spark, tmp_path):
    files = {
        "a.csv": 'Name,line_id,Lineitem quantity,Lineitem price,Discount Amount\n#1,1,2,3.5,0.5\n',
        "b c.csv": '\ufeffline_id,Name,Lineitem price,Lineitem quantity\n2,"#2\nx",9.5,7\n',
        "c%20d.csv": '"Tags ""a\nb""",Discount Amount,line_id,Name\n"x, 1",4,3,#3\n',
        "empty.csv": "", "unknown.csv": "Tags,More\n1,2\n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    got = tables.read_order_export_csv(spark, str(tmp_path)).orderBy("line_id")
    assert got.columns == tables.ORDER_LINES_SCHEMA.names
    rows = got.select("line_id", "order_name", "lineitem_quantity", "lineitem_price", "discount_amount").collect()
    assert [tuple(r) for r in rows] == [(1, "#1", 2, 3.5, 0.5), (2, "#2\nx", 7, 9.5, None), (3, "#3", None, None, 4.0)]


def test_catalog_sheets(spark, tmp_path):
    """Latin-1 sheets with escapes, null words and columns of both kinds of names; made up for the test."""
    (tmp_path / "p.csv").write_bytes('SKU,Product name,Extra\nABC-1,"Caf\xe9 \\u00e9t\\u00e9, A4",1\nABC-2,N/A,2\n'.encode("latin-1"))
    headers = {"SKU": "sku", "Product name": "product_name", "Category": "category_name", "Price": "list_price"}
    rows = tables.read_sheet_csv(spark, str(tmp_path / "p.csv"), tables.PRODUCTS_SCHEMA, headers).orderBy("sku").collect()
    assert [tuple(r) for r in rows] == [("ABC-1", "Café été, A4"), ("ABC-2", None)]
    (tmp_path / "c.csv").write_text("category,profit_margin\nPens,0.25\nInk,-1\nTape,none given\n")
    margins = tables.read_sheet_csv(spark, str(tmp_path / "c.csv"), tables.CATEGORIES_SCHEMA, {c: c for c in tables.CATEGORIES_SCHEMA.names})
    assert {tuple(r) for r in margins.collect()} == {("Pens", 0.25), ("Ink", -1.0), ("Tape", None)}
    (tmp_path / "s.csv").write_text('search_phrase,search_count\n"blue, pens",12\nnull,3\n" ink ",x\n')
    searches = tables.read_sheet_csv(spark, str(tmp_path / "s.csv"), tables.SEARCH_TERMS_SCHEMA, {c: c for c in tables.SEARCH_TERMS_SCHEMA.names})
    assert {tuple(r) for r in searches.collect()} == {("blue, pens", 12), (None, 3), (" ink ", None)}


def test_exported_results_read_back(spark, sf0001, tmp_path):
    names = ["customer_type_breakdown", "top_products_by_revenue", "geographic_sales"]
    out = str(tmp_path / "csv")
    for _ in range(2):
        report = {r["output"]: r for r in full_run.export_results_csv(spark, sf0001, out, names).collect()}
    assert sorted(report) == sorted(names)
    expected = jobs.ranked_products(spark, sf0001)
    assert report["top_products_by_revenue"]["row_count"] == expected.count() > 10
    assert report["top_products_by_revenue"]["header"] == ",".join(expected.columns)
    back = spark.read.options(**tables.CSV_OPTIONS, multiLine="true").schema(expected.schema).csv(f"{out}/top_products_by_revenue")
    assert {r["sku"]: r["units"] for r in back.collect()} == {r["sku"]: r["units"] for r in expected.collect()}


def test_exported_results_share_the_cleaned_lines(spark, sf0001, tmp_path, monkeypatch):
    cleaned, clean = [], jobs.lines.line_items
    monkeypatch.setattr(jobs.lines, "line_items", lambda raw: cleaned.append(raw) or clean(raw))
    names = ["geographic_sales", "discount_impact", "weekly_sales"]
    report = full_run.export_results_csv(spark, sf0001, str(tmp_path / "csv"), names).collect()
    assert len(cleaned) == 1 and sorted(r["output"] for r in report) == sorted(names)
