"""Sales by product tree, sales forecast and articles ordered together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.dates import day_literal, day_of
from gondola.functions.values import null_default
from gondola.operators.aggregates import MONEY, QTY, neg_sum, net_margin_term
from gondola.operators.hierarchy import REPORT_LEVELS, ancestor_at_level
from gondola.plans.audits import movement_dedup
from gondola.sources.tables import Tables


def sales_rollup_by_tree(t: Tables, as_of, sale_type: int = 150) -> DataFrame:
    """Sales of every node at levels 2 to 7 of the product tree (1) and the merchandising tree (2), and in total (level 1).

    Sales without a place at a level are in that level's row without a node, so
    the sums of every level equal the total.  Sales are added up by unit before
    they meet the trees; each unit is then one row per level, which also makes
    its count exact.
    """
    per_unit = movement_dedup(t.stock_movement.where(F.col("movement_type") == sale_type)).groupBy("unit_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(null_default("gross_amount", "decimal(18,4)")).alias("gross"),
        F.sum(net_margin_term()).alias("margin"))
    units = per_unit.join(t.article_unit.select("unit_id", "article_id"), "unit_id", "left")
    by_tree = None
    for tree, links in ((1, t.hierarchy_link), (2, t.merchandising_link)):
        nodes = ancestor_at_level(links, as_of, tree).groupBy("article_id").agg(
            *[F.max(F.when(F.col("level") == n, F.col("node_id"))).alias(f"level{n}") for n in REPORT_LEVELS])
        places = F.array(F.struct(F.lit(1).alias("level"), F.lit(None).cast("bigint").alias("node_id")),
                         *[F.struct(F.lit(n).alias("level"), F.col(f"level{n}").alias("node_id")) for n in REPORT_LEVELS])
        placed = units.join(nodes, "article_id", "left").select(
            F.lit(tree).alias("hierarchy_id"), "quantity", "gross", "margin", F.inline(places))
        by_tree = placed if by_tree is None else by_tree.union(placed)
    return by_tree.groupBy("hierarchy_id", "level", "node_id").agg(
        neg_sum("quantity", QTY).alias("quantity_sold"), neg_sum("gross", MONEY).alias("gross_revenue"),
        neg_sum("margin", MONEY).alias("net_margin"), F.count(F.lit(1)).alias("distinct_units"))


def weekly_revenue(t: Tables, as_of, level: int = 4, sale_type: int = 150) -> DataFrame:
    """Revenue per site, section and week (by its Monday) up to the last week that ended before the run day; gaps are 0."""
    last_week = F.date_sub(F.trunc(day_literal(as_of), "week"), 7)
    sections = ancestor_at_level(t.hierarchy_link, as_of).where(F.col("level") == level).select(
        "article_id", F.col("node_id").alias("section_id"))
    per_unit = (movement_dedup(t.stock_movement.where(F.col("movement_type") == sale_type))
                .groupBy("site_id", "unit_id", F.trunc(day_of("moved_at"), "week").alias("week"))
                .agg(F.sum(-null_default("gross_amount", "decimal(18,4)")).alias("revenue")).where(F.col("week") <= last_week))
    weekly = (per_unit.join(t.article_unit.select("unit_id", "article_id"), "unit_id").join(sections, "article_id")
              .groupBy("site_id", "section_id", "week").agg(F.sum("revenue").alias("revenue")))
    every_week = weekly.groupBy("site_id", "section_id").agg(F.min("week").alias("first")).select(
        "site_id", "section_id", F.explode(F.sequence("first", last_week, F.expr("interval 7 days"))).alias("week"))
    return every_week.join(weekly, ["site_id", "section_id", "week"], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast("double"))


def sales_forecast(t: Tables, as_of, weeks: int = 8, season: int = 52, level_share: float = 0.3,
                   season_share: float = 0.2) -> DataFrame:
    """Expected revenue of the next ``weeks`` weeks per site and section by seasonal exponential smoothing.

    The level follows revenue without its seasonal part, which is that of the
    week one season ago, 0 in the first season.  Both are folded over each
    series week by week; only the last season is carried along.
    """
    series = weekly_revenue(t, as_of).groupBy("site_id", "section_id").agg(
        F.max("week").alias("last"), F.array_sort(F.collect_list(F.struct("week", "revenue"))).alias("history"))

    def step(state, week):
        past = state["season"][0]
        level = (week["revenue"] - past) * level_share + state["level"] * (1 - level_share)
        seasonal = (week["revenue"] - level) * season_share + past * (1 - season_share)
        return F.struct(level.alias("level"), F.concat(F.slice(state["season"], 2, season - 1), F.array(seasonal)).alias("season"))

    start = F.struct(F.col("history")[0]["revenue"].alias("level"), F.array_repeat(F.lit(0.0), season).alias("season"))
    smoothed = series.select("site_id", "section_id", "last", F.aggregate("history", start, step).alias("end"))
    return (smoothed.select("site_id", "section_id", "last", "end.level", F.posexplode(F.slice("end.season", 1, weeks)))
            .select("site_id", "section_id", F.date_add("last", (F.col("pos") + 1) * 7).alias("week_start"),
                    (F.col("level") + F.col("col")).alias("forecast_revenue")))


def articles_ordered_together(order_line: DataFrame, min_share: float = 0.01, min_orders: int = 20) -> DataFrame:
    """Sets of two or more articles that at least ``min_orders`` orders, and ``min_share`` of all orders, have in common.

    Orders are dealt by article to trees of shared beginnings, so each task
    holds only what goes with its articles.
    """
    baskets = order_line.groupBy("order_id").agg(F.collect_set("article_id").alias("items"))
    orders = baskets.count()
    least = max(min_orders, math.ceil(round(min_share * orders, 6)))
    if orders < least:
        return baskets.limit(0).select(F.col("items").alias("articles"), F.lit(0).cast("bigint").alias("order_count"))
    # Half an order below the limit, so that rounding can't raise it.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / orders).fit(baskets).freqItemsets
    return found.where(F.size("items") > 1).select(F.array_sort("items").alias("articles"), F.col("freq").alias("order_count"))
