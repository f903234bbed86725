"""Readers for the four raw inputs.

The raw tables are:

* ``order_lines``: one row per exported order line (the large table),
* ``products``: the product catalog,
* ``categories``: the category margin sheet,
* ``search_terms``: the site-search report.

Parquet is the default format.  CSV exports from a storefront are read with
an explicit schema (no inference), the usual null tokens mapped to NULL and
multi-line quoted notes allowed.  Files of one folder may have different
columns: a value goes where the header of its own file says.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_name", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("paid_at", T.StringType()),
    T.StructField("lineitem_quantity", T.LongType()),
    T.StructField("lineitem_price", T.DoubleType()),
    T.StructField("lineitem_sku", T.StringType()),
    T.StructField("lineitem_name", T.StringType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("discount_amount", T.DoubleType()),
    T.StructField("shipping_province", T.StringType()),
    T.StructField("local", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
])

CATEGORIES_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("profit_margin", T.DoubleType()),
])

SEARCH_TERMS_SCHEMA = T.StructType([
    T.StructField("search_phrase", T.StringType()),
    T.StructField("search_count", T.LongType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "categories": CATEGORIES_SCHEMA,
    "search_terms": SEARCH_TERMS_SCHEMA,
}

# Storefront export headers and the column each one feeds.
ORDER_EXPORT_HEADERS = {
    "Line Id": "line_id",
    "Name": "order_name",
    "Company": "company",
    "Customer Type": "customer_type",
    "Paid at": "paid_at",
    "Lineitem quantity": "lineitem_quantity",
    "Lineitem price": "lineitem_price",
    "Lineitem sku": "lineitem_sku",
    "Lineitem name": "lineitem_name",
    "Total": "total",
    "Discount Amount": "discount_amount",
    "Shipping Province": "shipping_province",
    "Local": "local",
    "Notes": "note",
    "Exported at": "exported_at",
}

# Text values that spreadsheet exports use for "no value".
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
               "n/a", "nan", "null"]


# CSV that spreadsheets and :func:`read_sheet_csv` read back unchanged.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass(frozen=True)
class Tables:
    """The raw inputs of one analysis, as DataFrames."""

    order_lines: DataFrame
    products: DataFrame
    categories: DataFrame
    search_terms: DataFrame


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Read the four raw inputs from one folder of Parquet tables."""
    return Tables(*(read_table(spark, base_dir, n) for n in
                    ("order_lines", "products", "categories", "search_terms")))


#: Files whose headers are read side by side before a CSV folder is read.
HEADERS_AT_ONCE = 32


def _header(spark: SparkSession, path: str, encoding: str) -> tuple[str, ...]:
    """The names in the first record of a CSV file; none where it is empty."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, encoding))
        record = reader.readLine() or ""
        # A name in quotes may go on in the next line.
        while record.count('"') % 2 and (line := reader.readLine()) is not None:
            record += "\n" + line
    finally:
        stream.close()
    return tuple(next(csv.reader([record.removeprefix("\ufeff")]), ()))


def _read_csv(spark: SparkSession, path: str, headers: dict[str, str], encoding: str) -> DataFrame:
    """All records of the CSV files under ``path`` as text, with the columns that ``headers`` names.

    A column is found by its export header or by its own name, in each file for
    itself, and is null where a file lacks it.  Columns that no file has are
    left out.  Files with equal headers are read together.
    """
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    alike = defaultdict(list)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, names in zip(files, pool.map(lambda f: _header(spark, f, encoding), files)):
            alike[names].append(file)
    parts = []
    for names, same in alike.items():
        known = {column: names.index(name) for header, column in headers.items() for name in (column, header) if name in names}
        if known:
            raw = (spark.read.schema(", ".join(f"_{i} string" for i in range(len(names)))).option("header", True)
                   .option("multiLine", True).option("escape", '"').option("encoding", encoding).csv(same))
            parts.append(raw.select(*[F.col(f"_{i}").alias(column) for column, i in known.items()]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in headers.values()))
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return found.select(*[c for c in headers.values() if c in found.columns])


# A text in pieces: each escape that names a character, plain runs, other backslashes.
# Halves of a surrogate pair name a character only together.
_TEXT_PIECES = (r"""\\x[0-9a-fA-F]{2}|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"""
                r"""|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}|\\U(?!0000[dD][89a-fA-F])00(?:0[0-9a-fA-F]|10)[0-9a-fA-F]{4}"""
                r"""|\\[t'"\\]|[^\\]+|\\""")


def decode_escapes(text: Column) -> Column:
    r"""Backslash escapes (``\xHH \uHHHH \UHHHHHHHH \t \' \" \\``) as the characters they name, decoded once."""
    def character(piece: Column) -> Column:
        kind, rest = F.substring(piece, 1, 2), F.substring(piece, 3, 99)
        return (F.when(F.length(piece) < 2, piece)
                .when(kind.isin("\\x", "\\U") | ((kind == "\\u") & (F.length(piece) == 6)),
                      F.decode(F.unhex(F.lpad(rest, 8, "0")), "UTF-32"))
                .when(kind == "\\u", F.decode(F.unhex(F.replace(rest, F.lit("\\u"), F.lit(""))), "UTF-16BE"))
                .when(kind == "\\t", F.lit("\t"))
                .when(kind.isin("\\'", '\\"', "\\\\"), F.substring(piece, 2, 1))
                .otherwise(piece))

    pieces = F.regexp_extract_all(text, F.lit(_TEXT_PIECES), F.lit(0))
    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(pieces, character), "")).otherwise(text)


def _null_tokens_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    return df.select(*[
        F.when(F.array_contains(tokens, F.col(c)), F.lit(None)).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c) for c in df.columns])


def _typed_from_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[
        (F.col(f.name) if isinstance(f.dataType, T.StringType)
         else F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})")).alias(f.name)
        for f in schema.fields if f.name in df.columns])


def read_order_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read storefront CSV order exports into the ``order_lines`` layout.

    Exports may have been made with different columns over the years; columns
    of other names are left out.  Every column is read as text first; null tokens become NULL; numbers and
    the export time are cast with ``try_cast`` so a bad cell becomes NULL
    instead of failing the job.  ``paid_at`` stays raw text: its mixed
    layouts are handled by :func:`tillroll.sources.paid_at.parse_paid_at`.
    """
    renamed = _read_csv(spark, path, ORDER_EXPORT_HEADERS, "UTF-8")
    cleaned = _null_tokens_to_null(renamed, renamed.columns)
    typed = _typed_from_text(cleaned, ORDER_LINES_SCHEMA)
    missing = [f for f in ORDER_LINES_SCHEMA.fields if f.name not in typed.columns]
    for f in missing:
        typed = typed.withColumn(f.name, F.lit(None).cast(f.dataType))
    return typed.select(*ORDER_LINES_SCHEMA.fieldNames())


def read_sheet_csv(spark: SparkSession, path: str, schema: T.StructType,
                   headers: dict[str, str], encoding: str = "ISO-8859-1") -> DataFrame:
    """Read a catalog or margin sheet exported as CSV (Latin-1 by default).

    Null tokens become NULL, then backslash escapes in text are decoded.
    """
    renamed = _read_csv(spark, path, headers, encoding)
    cleaned = _null_tokens_to_null(renamed, renamed.columns)
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    decoded = cleaned.select(*[decode_escapes(F.col(c)).alias(c) if c in texts else c for c in cleaned.columns])
    return _typed_from_text(decoded, schema)
