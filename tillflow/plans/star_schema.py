"""A sales star schema for reporting: stores, operators, days, item versions, and one fact per sold or returned line.

Each dimension row's key is a hash of the columns that name it, so facts get
their keys without a lookup, and a later build gives the same keys. Missing
values make a member of their own: facts with an unknown store, operator, day or
item join to a row of NULLs and are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.receipts import RECEIPT_KEY, lowest_id_rows
from tillflow.plans.shredding import materialize
from tillflow.session import new_schema_dir, new_work_dir, prepare, remove_dir
from tillflow.sources.tables import read_table

DIMENSIONS = {"store": ["store_id"], "operator": ["mandant", "operator_id"], "day": ["receipt_date"],
              "item": ["item_id", "valid_from"]}

# Finding repeated lines keeps a task's lines in memory, in several copies of some 600 bytes.
LINES_PER_TASK = 250_000


def member_key(dimension: str) -> Column:
    """Key of the dimension's member that a row's columns name; NULL and empty text differ."""
    return F.md5(F.to_json(F.struct(*DIMENSIONS[dimension])).cast("binary")).alias(f"{dimension}_key")


def item_days(lines: DataFrame) -> DataFrame:
    """For each item and day with a line: the item's price then, and the day since when it has held.

    A day's price is the highest of its lines. Days without a price keep the version before them.
    """
    days = lines.where(F.col("item_id").isNotNull() & F.col("receipt_date").isNotNull()).groupBy(
        "item_id", "receipt_date").agg(F.max("regular_sales_unit_price").alias("price"))
    by_day = Window.partitionBy("item_id").orderBy("receipt_date")
    before = F.last("price", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("starts", F.col("price").isNotNull() & ~F.col("price").eqNullSafe(before))
    up_to_now = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("item_id", "receipt_date",
                       F.last(F.when(F.col("starts"), F.col("receipt_date")), ignorenulls=True).over(up_to_now).alias("valid_from"),
                       F.last("price", ignorenulls=True).over(up_to_now).alias("price"))


def dimension_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions of ``lines``, which carry their item version's ``valid_from`` and ``version_price``."""
    day = F.col("receipt_date")
    items = lines.groupBy("item_id", "valid_from").agg(
        F.max("version_price").alias("price"), F.max(F.struct(day, "item_description")).alias("d"),
        F.max(F.struct(day, "item_type")).alias("t"))
    following = Window.partitionBy("item_id").orderBy(F.col("valid_from").asc_nulls_first())
    return {
        "store": lines.groupBy("store_id").agg(F.max("mandant").alias("mandant")).select(member_key("store"), "*"),
        "operator": lines.groupBy("mandant", "operator_id").agg(F.mode("operator_name", True).alias("usual_name"))
        .select(member_key("operator"), "*"),
        "day": lines.select("receipt_date").distinct().select(
            member_key("day"), "receipt_date", F.year(day).alias("year"), F.quarter(day).alias("quarter"),
            F.month(day).alias("month"), F.weekofyear(day).alias("iso_week"), (F.weekday(day) + 1).alias("iso_weekday")),
        "item": items.select(
            member_key("item"), "item_id", "valid_from",
            F.when(F.col("item_id").isNotNull(), F.lead("valid_from").over(following)).alias("valid_until"), "price",
            F.col("d.item_description").alias("item_description"), F.col("t.item_type").alias("item_type")),
    }


def sales_facts(lines: DataFrame) -> DataFrame:
    """One fact per line with its four keys; units and amount count returns as negative."""
    sign = F.when(F.col("lineitem_kind") == "Return", F.lit(-1)).otherwise(F.lit(1))
    amount = F.col("quantity") * F.col("regular_sales_unit_price") - F.coalesce("discount_amount", F.lit(0.0))
    return lines.select("md5", "xml_linenum", "lineitem_linenum", *[member_key(d) for d in DIMENSIONS], "lineitem_kind",
                        (sign * F.col("quantity")).alias("units"), (sign * amount).alias("amount"))


def write_star_schema(positions: DataFrame, schema_dir: str) -> None:
    """Write ``dim_store``, ``dim_operator``, ``dim_day``, ``dim_item`` and ``fact_sales`` under ``schema_dir``.

    Lines that repeated loads brought again count once.
    """
    spark = prepare(positions.sparkSession)
    work = new_work_dir(spark, "star")
    tasks = positions.count() // LINES_PER_TASK + 1
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        positions = positions.repartition(tasks, *RECEIPT_KEY)
    lines = materialize(lowest_id_rows(positions), f"{work}/lines")
    versions = item_days(lines).withColumnRenamed("price", "version_price")
    lines = materialize(lines.join(versions, ["item_id", "receipt_date"], "left"), f"{work}/versioned")
    for name, rows in dimension_tables(lines).items():
        rows.write.mode("overwrite").parquet(f"{schema_dir}/dim_{name}")
    sales_facts(lines).write.mode("overwrite").parquet(f"{schema_dir}/fact_sales")
    remove_dir(spark, work)


def sales_star_schema(spark: SparkSession, folder: str, schema_dir: str | None = None) -> DataFrame:
    """Build the star schema, and read every fact back through its store, day and item."""
    base = schema_dir or new_schema_dir(spark, "star")
    write_star_schema(read_table(spark, folder, "receipt_positions"), base)
    facts = spark.read.parquet(f"{base}/fact_sales")
    for name in ("store", "day", "item"):
        facts = facts.join(spark.read.parquet(f"{base}/dim_{name}"), f"{name}_key")
    return facts.select("md5", "xml_linenum", "lineitem_linenum", "store_id", "receipt_date", "item_id",
                        F.col("valid_from").alias("item_valid_from"), "units", "amount")


# The same facts in plain SQL (DuckDB dialect, the table as a view).
SALES_STAR_SCHEMA_SQL = """
WITH lowest AS (SELECT md5, xml_linenum, MIN(header_id) AS header_id FROM receipt_positions GROUP BY ALL),
     facts AS (SELECT DISTINCT p.* FROM receipt_positions p JOIN lowest USING (md5, xml_linenum, header_id)),
     priced AS (SELECT item_id, receipt_date, MAX(regular_sales_unit_price) AS price FROM facts
                WHERE item_id IS NOT NULL AND receipt_date IS NOT NULL AND regular_sales_unit_price IS NOT NULL GROUP BY ALL),
     steps AS (SELECT *, LAG(price) OVER (PARTITION BY item_id ORDER BY receipt_date) AS before FROM priced),
     versions AS (SELECT item_id, receipt_date AS valid_from FROM steps WHERE price IS DISTINCT FROM before)
SELECT f.md5, f.xml_linenum, f.lineitem_linenum, f.store_id, f.receipt_date, f.item_id, v.valid_from AS item_valid_from,
       CASE WHEN lineitem_kind = 'Return' THEN -quantity ELSE quantity END AS units,
       (quantity * regular_sales_unit_price - COALESCE(discount_amount, 0))
           * CASE WHEN lineitem_kind = 'Return' THEN -1 ELSE 1 END AS amount
FROM facts f ASOF LEFT JOIN versions v ON f.item_id = v.item_id AND f.receipt_date >= v.valid_from
"""
