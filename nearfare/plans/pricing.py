"""What products usually cost: fares that don't fit, and the cheapest offer on each route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfare.operators.prepare import drop_unpriced, latest_version
from nearfare.sources.tables import read_cab_products, read_cab_rides

#: A spread below this share of the fares' own is rounding, not a residual.
ROUNDING = 1e-12


def priced_rides(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every ride with a usable fare, other fields as delivered."""
    return drop_unpriced(latest_version(read_cab_rides(spark, folder)))


def _finite(name: str) -> Column:
    return F.abs(F.col(name).cast("double")) < float("inf")


def fares_off_the_line(rides: DataFrame, most: float = 3.0) -> DataFrame:
    """Rides whose fare before surge lies more than ``most`` standard deviations from their product's line.

    The line of fare on distance and the spread around it come from sums per product, so a
    product with most of the rides is summed in parts. Rides without a product or a finite
    distance, price and surge above 0 take no part; no surge multiplier means 1. Products with
    a single distance, or with all fares on the line, have no suspects.
    """
    usable = (
        rides.withColumn("surge", F.coalesce("surge_multiplier", F.lit(1.0)))
        .where(F.col("product_id").isNotNull() & _finite("distance") & _finite("price") & _finite("surge") & (F.col("surge") > 0))
        .select("id", "product_id", "distance", "price", "surge", F.col("distance").cast("double").alias("miles"), (F.col("price") / F.col("surge")).alias("base"))
    )
    lines = usable.groupBy("product_id").agg(
        F.regr_slope("base", "miles").alias("rate"),
        F.regr_intercept("base", "miles").alias("start"),
        F.regr_sxx("base", "miles").alias("sxx"),
        F.regr_sxy("base", "miles").alias("sxy"),
        F.regr_syy("base", "miles").alias("syy"),
        F.count("*").alias("rides"),
    ).where("sxx > 0")
    unexplained = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    lines = lines.where(unexplained > F.col("syy") * ROUNDING).select("product_id", "rate", "start", F.sqrt(unexplained / F.col("rides")).alias("spread"))
    usual = F.col("start") + F.col("rate") * F.col("miles")
    return (
        usable.join(lines, "product_id")
        .withColumn("deviations", (F.col("base") - usual) / F.col("spread"))
        .where(F.abs("deviations") > most)
        .select("id", "product_id", "distance", "price", (usual * F.col("surge")).alias("expected_price"), "deviations")
    )


def suspect_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted fares to check before they serve as training labels."""
    return fares_off_the_line(priced_rides(spark, folder))


def cheapest_offers(rides: DataFrame, products: DataFrame) -> DataFrame:
    """Per route and party size, the product with the lowest median fare and the best median of other companies.

    A product suits parties up to its seats. Places are compared without case and outer spaces;
    rides without a source, a destination or a product of the catalogue are left out. Equal
    medians go to the smallest product id.
    """
    place = {c: F.lower(F.trim(c)) for c in ("source", "destination")}
    medians = (
        rides.withColumns(place).where("source <> '' and destination <> ''")
        .join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("source", "destination", "product_id")
        .agg(F.median("price").alias("median_price"), F.count("*").alias("rides"))
    )
    parties = products.select(F.col("seats").alias("party")).distinct()
    suitable = products.join(parties, F.col("seats") >= F.col("party"))
    # One best product per company first, so that the runner-up is another company's.
    route = ["source", "destination", "party"]
    best = medians.join(suitable, "product_id").groupBy(*route, "cab_type").agg(
        F.min(F.struct("median_price", "product_id", "cab_type", "name", "rides")).alias("offer")
    )
    offers = best.groupBy(*route).agg(F.sort_array(F.collect_list("offer")).alias("offers"))
    return offers.withColumns({"best": F.get("offers", F.lit(0)), "rival": F.get("offers", F.lit(1))}).select(
        *route, "best.product_id", "best.cab_type", "best.name", "best.median_price", "best.rides", F.col("rival.median_price").alias("rival_price")
    )


def cheapest_product_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest product on each route for each size of party."""
    return cheapest_offers(priced_rides(spark, folder), read_cab_products(spark, folder))
