"""Order lines for people outside, without a way back to the customers."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.gold import star_from_source
from lakeshore.sources.tables import stage

#: Customers who must share a combination of attributes before it is shown.
SHARED_BY = 10
ATTRIBUTES = ["customer_country", "customer_gender", "customer_marital_status", "birth_decade"]


def anonymous_order_lines(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Order lines with a token in place of the customer, written without identifying columns.

    Tokens are hashes of the customer's key with ``secret`` and can't be computed without
    it. With the same secret and the same star, exports have the same tokens; by
    default each export draws its own, which is kept nowhere. Personal attributes
    are NULL where fewer than ``SHARED_BY`` customers share all four.
    """
    star = star_from_source(spark, source_dir)
    decade = (F.floor(F.year("customer_birth_date") / 10) * 10).cast("int").alias("birth_decade")
    combination = F.struct(*ATTRIBUTES).alias("_all")
    common = (star.dim_customers.select("*", decade).groupBy(combination).count().where(F.col("count") >= SHARED_BY)
              .select("_all", F.lit(True).alias("_shown")))
    lines = star.order_lines("customer_key").select("*", decade).withColumn("_all", F.struct(*ATTRIBUTES))
    key = secret or secrets.token_hex(32)
    # Hashed twice with the secret, so that a token can't be extended to another one.
    token = F.sha2(F.concat(F.lit(key), F.sha2(F.concat(F.lit(key), F.col("customer_key").cast("string")), 256)), 256)
    shown = F.col("_shown") & F.col("customer_key").isNotNull()
    return stage(spark, lines.join(common, "_all", "left").select(
        token.alias("customer_token"), *[F.when(shown, F.col(c)).alias(c) for c in ATTRIBUTES], "product_number",
        "product_category_name", "order_date", "order_qty", "total_amount"), "anonymous-lines")
