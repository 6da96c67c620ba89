"""Second reading of landed sale lines that the strict load rejects.

A first line that names the six columns once each, in any order and case,
tells where each field stands. Fields may be quoted, padded, missing, ``NA``
or carry a currency sign, and days may come first in dates. Whatever is still
unclear stays rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesight.plans.committed import CommittedTables
from salesight.sources.sales_csv import DATE_PATTERN, INTEGER_PATTERN, PRICE_PATTERN, SALES_FIELDS, classify_lines, valid_sales

DAY_FIRST_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
LINE_KEY = ["source_file", "line_no"]


def _clean(name: str, text: Column) -> Column:
    """The field without outer spaces, enclosing quotes and a price's currency sign; null where it says nothing."""
    bare = F.regexp_replace(F.trim(text), r'(?s)\A"(.*)"\z', "$1")
    if name == "price":
        bare = F.regexp_replace(bare, r"\A\$", "")
    return F.when(~bare.isin("", "NA"), bare)


def _read(name: str, text: Column) -> Column:
    if name == "price":
        return F.when(text.rlike(PRICE_PATTERN), text.cast("double"))
    if name == "order_date":
        day = F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
        return F.coalesce(day, F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_date(text, "dd/MM/yyyy"))).cast("timestamp_ntz")
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def column_places(lines: DataFrame) -> DataFrame:
    """Per file whose first line names each column once: ``places``, the columns' positions from 0."""
    names = F.transform(F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1), lambda name: F.lower(F.trim(name)))
    heads = lines.where("line_no = 1").select("source_file", names.alias("names")).dropDuplicates(["source_file"])
    once = [F.size("names") - F.size(F.array_remove("names", c)) == 1 for c in SALES_FIELDS]
    places = F.struct(*[(F.array_position("names", c) - 1).cast("int").alias(c) for c in SALES_FIELDS])
    return heads.where(reduce(and_, once)).select("source_file", places.alias("places"))


def reread(rejected: DataFrame, places: DataFrame) -> DataFrame:
    """Rejected lines with their six fields and whether these are clear (``recovered``)."""
    placed = rejected.join(places, "source_file", "left")
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1)
    texts = placed.withColumn("fields", fields).select(
        *LINE_KEY, "line", "places", *[_clean(c, F.get("fields", F.col(f"places.{c}"))).alias(c) for c in SALES_FIELDS]
    )
    readable = reduce(and_, [F.col(c).isNull() | _read(c, F.col(c)).isNotNull() for c in SALES_FIELDS])
    clear = (F.col("line_no") > 1) & F.col("places").isNotNull() & readable & F.coalesce(*SALES_FIELDS).isNotNull()
    return texts.select(*LINE_KEY, "line", clear.alias("recovered"), *[_read(c, F.col(c)).alias(c) for c in SALES_FIELDS])


def load_strictly(tables: CommittedTables, name: str, lines: DataFrame) -> None:
    """Stores the valid lines as ``sales``, the others as ``rejected`` and each file's column places."""
    classified = classify_lines(lines)
    step = tables.begin(name)
    step.append("sales", valid_sales(classified).select(*LINE_KEY, *SALES_FIELDS))
    step.append("rejected", classified.where("not valid").select(*LINE_KEY, "line"))
    step.append("column_places", column_places(lines))
    step.commit()


def recover(tables: CommittedTables, name: str) -> DataFrame:
    """Moves the clear ones of the ``rejected`` lines to ``sales``; returns the added rows.

    Lines that stay rejected keep their file, number and text. A repeat finds
    nothing to add.
    """
    step = tables.begin(name)
    judged = step.replace("judged", reread(step.read("rejected"), step.read("column_places")))
    added = step.append("sales", judged.where("recovered").select(*LINE_KEY, *SALES_FIELDS))
    step.replace("rejected", judged.where("not recovered").select(*LINE_KEY, "line"))
    step.commit()
    return added


# Reference SQL (DuckDB): the lines that only the second reading understands.
RECOVERED_SALES_SQL = r"""
WITH l AS (SELECT DISTINCT source_file, line_no, regexp_replace(line, '\r$', '') AS t FROM sales_csv_lines),
h AS (SELECT source_file, t AS header, list_transform(string_split(t, ','), lambda x: lower(trim(x))) AS names FROM l WHERE line_no = 1),
k AS (SELECT * FROM h WHERE len(list_filter(['order_id','customer_id','product_id','quantity','price','order_date'],
        lambda c: len(list_filter(names, lambda n: n = c)) = 1)) = 6),
f AS (SELECT l.*, header, list_transform(['order_id','customer_id','product_id','quantity','price','order_date'],
        lambda c: regexp_replace(trim(string_split(t, ',')[list_position(names, c)]), '^"(.*)"$', '\1', 's')) AS v
      FROM l JOIN k USING (source_file) WHERE line_no > 1),
n AS (SELECT source_file, line_no, header, t, list_transform([v[1], v[2], v[3], v[4], regexp_replace(v[5], '^\$', ''), v[6]],
        lambda x: CASE WHEN x NOT IN ('', 'NA') THEN x END) AS v FROM f),
r AS (SELECT *,
        [CASE WHEN regexp_full_match(v[1], '-?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END,
         CASE WHEN regexp_full_match(v[2], '-?[0-9]+') THEN TRY_CAST(v[2] AS BIGINT) END,
         CASE WHEN regexp_full_match(v[3], '-?[0-9]+') THEN TRY_CAST(v[3] AS BIGINT) END,
         CASE WHEN regexp_full_match(v[4], '-?[0-9]+') THEN TRY_CAST(v[4] AS BIGINT) END] AS i,
        CASE WHEN regexp_full_match(v[5], '[0-9]+(\.[0-9]+)?') THEN CAST(v[5] AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(v[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(v[6], '%Y-%m-%d')
             WHEN regexp_full_match(v[6], '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(v[6], '%d/%m/%Y') END AS day
      FROM n)
SELECT source_file, line_no, i[1] AS order_id, i[2] AS customer_id, i[3] AS product_id, i[4] AS quantity, price, day AS order_date
FROM r
WHERE (v[1] IS NULL OR i[1] IS NOT NULL) AND (v[2] IS NULL OR i[2] IS NOT NULL) AND (v[3] IS NULL OR i[3] IS NOT NULL)
  AND (v[4] IS NULL OR i[4] IS NOT NULL) AND (v[5] IS NULL OR price IS NOT NULL) AND (v[6] IS NULL OR day IS NOT NULL)
  AND COALESCE(v[1], v[2], v[3], v[4], v[5], v[6]) IS NOT NULL
  AND NOT (header = 'order_id,customer_id,product_id,quantity,price,order_date' AND len(string_split(t, ',')) = 6
    AND regexp_full_match(t, '(-?[0-9]+,){4}[0-9]+(\.[0-9]+)?,[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND i[1] IS NOT NULL AND i[2] IS NOT NULL AND i[3] IS NOT NULL AND i[4] IS NOT NULL AND day IS NOT NULL)
"""
