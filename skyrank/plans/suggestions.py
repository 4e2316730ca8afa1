"""Helping out with requests that name an unknown airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrank.config import STATUS_OK, STATUS_UNKNOWN_AIRPORT
from skyrank.operators.near_codes import one_edit_apart
from skyrank.plans.recommend import resolve
from skyrank.sources import tables, workspace


def airport_code_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Known airports for each unknown code in requests, those asked for most first."""
    airports = tables.read_table(spark, folder, "airport_codes")
    requests = resolve(tables.read_table(spark, folder, "route_requests"), airports)
    named = requests.select("status", F.explode(F.array_distinct(F.array("origin", "dest"))).alias("code"))
    asked = named.groupBy("code").agg(
        F.count_if(F.col("status") == STATUS_UNKNOWN_AIRPORT).alias("requests"),
        F.count_if(F.col("status") == STATUS_OK).alias("popularity"),
    )
    asked = workspace.stage(asked, "asked-codes")
    known = airports.select(F.col("Origin").alias("suggestion")).distinct()
    unknown = asked.where(F.col("requests") > 0).join(known, F.col("code") == F.col("suggestion"), "left_anti")
    popular = asked.select(F.col("code").alias("suggestion"), "popularity")
    found = one_edit_apart(unknown.select("code"), known).join(popular, "suggestion", "left")
    best = Window.partitionBy("code").orderBy(F.desc("popularity"), "suggestion")
    found = found.withColumn("popularity", F.coalesce("popularity", F.lit(0)).cast("long"))
    found = found.withColumn("rank", F.row_number().over(best))
    return unknown.select("code", "requests").join(found, "code", "left").select(
        "code", "suggestion", "requests", "popularity", "rank"
    )
