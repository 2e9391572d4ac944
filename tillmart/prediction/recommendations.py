"""Products that a household hasn't bought yet but is likely to, as candidates for personal coupons.

A product's score is its number of buyers times the household's taste for its commodity. Taste is 1 for a commodity
the household never bought, and grows with the products it chose there, relative to how often anyone does.

Within a commodity the order is the same for everyone, so households are never paired with the whole catalogue. Each
commodity has a popularity chart, of which only a household's first ``k`` open places, the unbought ones, can matter.
The charts compete with their first open place, and only the best ``k`` of them are read any further.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    to_json,
)

from tillmart.analytics.products import COMMODITY_KEYS
from tillmart.frames import union_by_name
from tillmart.model.star import StarModel
from tillmart.operators.joins import lookup_join
from tillmart.operators.ranking import running_totals, top_per_group
from tillmart.scratch import materialize


def recommend_products(
    model: StarModel, cutoff: date, k: int = 10, prior_purchases: float = 150.0
) -> DataFrame:
    """The ``k`` best unbought products, with ``position`` and ``score``, of each household seen by the cutoff.

    ``prior_purchases`` is how many distinct products a household must have bought before its own taste weighs as
    much as popularity.
    """
    bought = (
        model.purchases.filter(col("date_key") <= lit(cutoff))
        .select("household_key", "product_id")
        .distinct()
    )
    bought = materialize(bought.sortWithinPartitions("product_id"), "bought")
    places = _rank_products_by_commodity(model, bought)
    choices = _find_candidate_ranks(
        lookup_join(
            bought, places.select("product_id", "chart", "place"), "product_id"
        ),
        k,
    )

    # Few places are open to anyone first, so these can be broadcast long after the catalogue no longer can.
    wanted = choices.select("chart", explode("open").alias("place")).distinct()
    offers = materialize(places.join(wanted, ["chart", "place"], "left_semi"), "offers")
    taste = 1 + col("chosen") * col("rarity") / prior_purchases

    def best(rows: DataFrame, place: Column) -> DataFrame:
        offered = lookup_join(
            rows.select(*choices.columns, place.alias("place")),
            offers,
            ["chart", "place"],
        )
        scored = offered.withColumn("score", col("buyers") * taste)
        return top_per_group(
            scored, ["household_key"], [desc("score"), "product_id"], k
        )

    leading_charts = materialize(best(choices, get("open", 0)), "leading-charts")
    # Each chart ahead of another has a product that beats all of the other's.
    within_reach = F.slice("open", 1, k + 1 - col("position"))
    return best(leading_charts, explode(within_reach)).select(
        "household_key", "position", "product_id", "score"
    )


def _rank_products_by_commodity(model: StarModel, bought: DataFrame) -> DataFrame:
    """A stored table of each product's ``buyers`` and ``place`` in its ``chart``, and that commodity's ``rarity``.

    The charts are numbered in the order of their leading products.
    """
    most_bought = [desc("buyers"), "product_id"]
    terms = {"rows": lit(1), "purchases": col("buyers")}
    buyers = model.describe(
        bought.groupBy("product_id").agg(count("*").alias("buyers")), *COMMODITY_KEYS
    )
    named = buyers.select(
        "product_id", "buyers", to_json(array(*COMMODITY_KEYS)).alias("commodity")
    )
    ranked = running_totals(
        named, most_bought, terms, within=["commodity"]
    ).withColumnsRenamed(
        {"running_rows": "place", "total_purchases": "chart_purchases"}
    )
    leaders = materialize(
        ranked.filter(col("place") == 1).drop("running_purchases"), "leaders"
    )
    charts = running_totals(
        leaders, most_bought, terms | {"purchases": col("chart_purchases")}
    ).select(
        "commodity",
        col("running_rows").cast("int").alias("chart"),
        (col("total_purchases") / col("chart_purchases")).alias("rarity"),
    )
    numbered = lookup_join(ranked, materialize(charts, "charts"), "commodity")
    return materialize(
        numbered.select(
            "chart", col("place").cast("int"), "product_id", "buyers", "rarity"
        ),
        "places",
    )


def _find_candidate_ranks(taken: DataFrame, k: int) -> DataFrame:
    """Per household and chart, the number of products ``chosen`` and the first ``k`` ``open`` places, filled or not.

    Only the first ``k`` charts that it never bought from are listed, since their leaders beat all of the later ones.
    """
    per_chart = taken.repartition("household_key", "chart").groupBy(
        "household_key", "chart"
    )
    tried = materialize(
        per_chart.agg(
            count("*").alias("chosen"),
            _smallest_missing_integers("place", k).alias("open"),
        ),
        "tried",
    )
    untried = tried.groupBy("household_key").agg(
        explode(_smallest_missing_integers("chart", k)).alias("chart")
    )
    all_open = untried.withColumns({"chosen": lit(0), "open": sequence(lit(1), lit(k))})
    return union_by_name([tried, materialize(all_open, "untried")])


def _smallest_missing_integers(number: str, k: int) -> Column:
    """An aggregate: the ``k`` smallest positive integers that are not among a group's distinct ones."""
    enough = sequence(lit(1), (count("*") + k).cast("int"))
    return F.slice(sort_array(array_except(enough, collect_list(number))), 1, k)
