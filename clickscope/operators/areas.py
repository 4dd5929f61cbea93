"""Area operators: click enrichment, product counts with the city-share remark, rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import OTHER_CITIES_LABEL, format_percent
from clickscope.operators.ranking import top_n_with_ties


def filter_product_clicks(actions: DataFrame) -> DataFrame:
    """Rows that click a product (click_product_id > -1; NULL excluded)."""
    return actions.where(F.col("click_product_id") > -1)


def enrich_clicks(actions: DataFrame, cities: DataFrame, products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Product clicks joined to their city (area, city_name) and product name; unmatched rows drop.

    Both dimensions are catalogues; Spark broadcasts them when their
    measured size is under the broadcast threshold and falls back to a
    shuffle join otherwise.
    """
    clicks = filter_product_clicks(actions).select(*keep, "city_id", "click_product_id")
    return (
        clicks.join(cities.select("city_id", "city_name", "area"), "city_id", "inner")
        .join(
            products.select(F.col("product_id").alias("click_product_id"), "product_name"),
            "click_product_id",
            "inner",
        )
        .select(*keep, "area", "city_name", "click_product_id", "product_name")
    )


def city_remark(n1, city1, n2, city2, total) -> F.Column:
    """'c1:p1, c2:p2, 其他:p3' from the two leading cities' clicks and the group total.

    The rest share is (1 - share1) - share2 in doubles, a missing share
    being 0, so it can print as '-0.00%'.
    """
    s1 = F.col(n1) / F.col(total)
    s2 = F.coalesce(F.col(n2) / F.col(total), F.lit(0.0))
    rest = (F.lit(1.0) - F.coalesce(s1, F.lit(0.0))) - s2
    return F.concat_ws(
        ", ",
        F.concat(F.col(city1), F.lit(":"), format_percent(s1)),
        F.concat(F.col(city2), F.lit(":"), format_percent(s2)),
        F.concat(F.lit(OTHER_CITIES_LABEL + ":"), format_percent(rest)),
    )


def city_click_counts(clicks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Clicks per (keys, area, product_name, city_name) as ``n``."""
    return clicks.groupBy(*keys, "area", "product_name", "city_name").agg(F.count("*").alias("n"))


def products_from_city_counts(per_city: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Clicks per (keys, area, product_name) with the city-share remark, from per-city counts ``n``.

    One window per group (bounded by the number of cities) yields the
    group total and the two leading cities, ties by city_name.
    """
    g = [*keys, "area", "product_name"]
    w = Window.partitionBy(*g)
    ranked = per_city.withColumn("total", F.sum("n").over(w)).withColumn(
        "rn", F.row_number().over(w.orderBy(F.col("n").desc(), F.col("city_name").asc()))
    )
    lead = ranked.where(F.col("rn") <= 2).groupBy(*g).agg(
        F.max("total").alias("click_count"),
        F.max(F.when(F.col("rn") == 1, F.col("city_name"))).alias("city1"),
        F.max(F.when(F.col("rn") == 1, F.col("n"))).alias("n1"),
        F.max(F.when(F.col("rn") == 2, F.col("city_name"))).alias("city2"),
        F.max(F.when(F.col("rn") == 2, F.col("n"))).alias("n2"),
    )
    return lead.select(
        *g,
        F.col("click_count").cast("bigint").alias("click_count"),
        city_remark("n1", "city1", "n2", "city2", "click_count").alias("remark"),
    )


def area_product_counts(clicks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Clicks per (keys, area, product_name) with the city-share remark.

    Counts are first folded per city (map-side partial aggregation), so the
    remark's window only sees one row per city of a group.
    """
    return products_from_city_counts(city_click_counts(clicks, keys), keys)


def area_top_products(counts: DataFrame, n: int = 3, keys: Sequence[str] = ()) -> DataFrame:
    """Groups ranked at most n by click_count within their area (rank with gaps; ties kept)."""
    return top_n_with_ties(counts, [*keys, "area"], [F.col("click_count").desc()], n)
