"""Resolve free-text locations to a city and region, using the locations seen across all postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import WHITE_SPACE
from hireloom.operators.lookup import Lookup
from hireloom.storage.scratch import materialize


def resolve_posting_locations(postings: DataFrame) -> DataFrame:
    """Return each distinct location with its ``city``, ``region`` and counts of ``postings`` and ``candidates``.

    Locations with exactly two comma-separated parts define the known places, ignoring case and surrounding
    whitespace. Each place uses its most frequent spelling. A city-only location matches any place with that
    city name, and a longer location matches any place named by two adjacent parts. The candidate with the
    most postings is selected. If there is no candidate, city and region are null.
    """
    trimmed_parts = F.transform(
        F.split("location", ","), lambda part: F.trim(part, F.lit(WHITE_SPACE))
    )
    locations = materialize(
        postings.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(F.count("*").alias("postings"))
        .withColumn("pieces", F.array_remove(trimmed_parts, ""))
    )
    pairs_sql = "array_compact(transform(pieces, (piece, at) -> lower(piece) || ',' || lower(get(pieces, at + 1))))"
    mentions = locations.selectExpr(
        "location",
        "postings",
        f"explode_outer(if(size(pieces) = 1, array(lower(pieces[0])), array_distinct({pairs_sql}))) AS mention",
    )
    return (
        Lookup(_build_place_lookup(locations), ["mention"])
        .join(mentions, spread_by="location")
        .groupBy("location", "postings")
        .agg(
            F.min("place").alias("place"),
            F.zeroifnull(F.sum("candidates")).alias("candidates"),
        )
        .select("location", "place.city", "place.region", "postings", "candidates")
    )


def _build_place_lookup(locations: DataFrame) -> DataFrame:
    """Build a lookup with one row per ``mention``, so a city in several regions causes no join fan-out."""
    places = (
        locations.filter("size(pieces) = 2")
        .groupBy(F.get("pieces", 0).alias("city"), F.get("pieces", 1).alias("region"))
        .agg(F.sum("postings").alias("postings"))
        .groupBy(
            F.lower("city").alias("city_key"), F.lower("region").alias("region_key")
        )
        .agg(
            F.expr("-sum(postings) AS rank"),
            F.expr("min((-postings, city, region)) AS usual"),
        )
        .selectExpr(
            "explode(array(city_key, city_key || ',' || region_key)) AS mention",
            "named_struct('rank', rank, 'city', usual.city, 'region', usual.region) AS place",
        )
    )
    return materialize(
        places.groupBy("mention").agg(
            F.min("place").alias("place"), F.count("*").alias("candidates")
        )
    )
