"""Relational jobs in Spark SQL: grouped sums with and without a filter on the sum, and a union
of two filtered order feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.formats import order_line
from ..sources.tables import read_table


# The record a word-frequency result is bound to.
WORD_FREQUENCY = T.StructType([T.StructField("word", T.StringType()), T.StructField("frequency", T.LongType())])


def word_frequency_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total frequency per exact word value (null words form one group), bound to the
    ``word string, frequency bigint`` record."""
    tallies = read_table(spark, tables_dir, "word_tallies")
    totals = spark.sql("SELECT word, SUM(frequency) AS frequency FROM {tallies} GROUP BY word", tallies=tallies)
    return totals.to(WORD_FREQUENCY)


def word_frequency_having(spark: SparkSession, tables_dir: str, total: int = 2) -> DataFrame:
    """Words whose total frequency is exactly ``total``."""
    tallies = read_table(spark, tables_dir, "word_tallies")
    return spark.sql(
        "SELECT word, SUM(frequency) AS frequency FROM {tallies} GROUP BY word HAVING SUM(frequency) = {total}",
        tallies=tallies,
        total=total,
    )


def union_orders(orders_a: DataFrame, orders_b: DataFrame) -> DataFrame:
    """Feed A orders with amount above 2 followed by feed B orders with amount below 2.

    Works on batch and streaming frames alike; as a stream the result is append-only.
    """
    spark = orders_a.sparkSession
    union = spark.sql(
        "SELECT seq, feed, user_id, product, amount FROM {a} WHERE amount > 2 "
        "UNION ALL SELECT seq, feed, user_id, product, amount FROM {b} WHERE amount < 2",
        a=orders_a,
        b=orders_b,
    )
    return union.withColumn("line", order_line("user_id", "product", "amount"))


def orders_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of the two order feeds stored in one table, with each order's text line."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return union_orders(orders.where("feed = 'A'"), orders.where("feed = 'B'"))


# Total frequency per word.
WORD_FREQUENCY_TOTALS_SQL = "SELECT word, SUM(frequency)::BIGINT AS frequency FROM word_tallies GROUP BY word"

# Words whose frequencies add up to exactly two.
WORDS_TOTALLING_TWO_SQL = (
    "SELECT word, SUM(frequency)::BIGINT AS frequency FROM word_tallies GROUP BY word HAVING SUM(frequency) = 2"
)

# Feed A orders above 2 and feed B orders below 2, with their text line.
ORDERS_UNION_SQL = """
SELECT seq, feed, user_id, product, amount,
       'Order{user=' || coalesce(user_id::VARCHAR, 'null') || ', product=''' || coalesce(product, 'null')
       || ''', amount=' || amount::VARCHAR || '}' AS line
FROM shop_orders WHERE (feed = 'A' AND amount > 2) OR (feed = 'B' AND amount < 2)
"""


def products_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that some buyer ordered both of, with buyers of both and of each, and the lift over chance."""
    orders = read_table(spark, tables_dir, "shop_orders").where("user_id is not null and product is not null")
    bought = orders.select("user_id", "product").distinct()
    per_product = bought.groupBy("product").agg(F.count("*").alias("n"))
    everyone = bought.select(F.count_distinct("user_id")).scalar()
    other = bought.select("user_id", F.col("product").alias("product_b"))
    pairs = bought.withColumnRenamed("product", "product_a").join(other, "user_id").where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("buyers"))
    pairs = pairs.join(per_product.toDF("product_a", "buyers_a"), "product_a").join(per_product.toDF("product_b", "buyers_b"), "product_b")
    lift = F.col("buyers").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return pairs.select("product_a", "product_b", "buyers", "buyers_a", "buyers_b", lift.alias("lift"))


# Products ordered by the same buyers, in SQL.
PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, product FROM shop_orders WHERE user_id IS NOT NULL AND product IS NOT NULL),
p AS (SELECT product, count(*) AS n FROM b GROUP BY product)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS buyers, any_value(p.n) AS buyers_a, any_value(q.n) AS buyers_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT user_id) FROM b) / (any_value(p.n)::DOUBLE * any_value(q.n)) AS lift
FROM b x JOIN b y ON x.user_id = y.user_id AND x.product < y.product
JOIN p ON p.product = x.product JOIN p q ON q.product = y.product
GROUP BY x.product, y.product
"""
