"""Cost of goods: stock and sales valued first in, first out, and sales beside the latest purchase price.

Both match each row with the latest one before it.  Rows are sorted within one
period of their key, and what an earlier period left over comes with the
period, so a key with very many rows is sorted in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.dates import day_of, month_of
from gondola.functions.values import null_default, price_extension
from gondola.operators.aggregates import QTY
from gondola.operators.joins import join_catalogue

PAIR = ["site_id", "unit_id"]


def _lots_and_sales(stock_movement: DataFrame, sale_type: int) -> DataFrame:
    """Places on each pair's line of goods, which lays all goods that came in end to end, oldest first.

    A lot has the place of its first unit, the cost of all goods before it and
    its cost per unit.  Goods taken out stand at the same places as the goods
    that they take, so a sale is a stretch from one place to another, shown by
    the sign with which the cost up to there counts.  One row per pair stands
    where its taken goods end.  Quantities are whole thousandths.
    """
    by_month = [*PAIR, "month"]
    moves = (stock_movement.select("movement_id", *PAIR, month_of("moved_at").alias("month"), "moved_at", "movement_type",
                                   (F.col("quantity") * 1000).cast("long").alias("qty"), "cost_amount")
             .repartition(*by_month).dropDuplicates([*by_month, "movement_id"])
             .withColumn("came", F.greatest("qty", F.lit(0))).withColumn("went", F.greatest(-F.col("qty"), F.lit(0)))
             .withColumn("cost", F.when(F.col("qty") > 0, null_default("cost_amount", "decimal(18,4)")).otherwise(0)))
    is_sale = (F.col("movement_type") == sale_type) & (F.col("went") > 0)
    months = moves.groupBy(*by_month).agg(F.sum("came").alias("came"), F.sum("went").alias("went"), F.sum("cost").alias("cost"),
                                          F.sum(F.when(is_sale, F.col("went")).otherwise(0)).alias("sold"))
    whole, so_far = Window.partitionBy(*PAIR), Window.partitionBy(*PAIR).orderBy("month")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    months = (months.select(*by_month, F.row_number().over(so_far).alias("number"), F.sum("came").over(so_far).alias("came_by_end"),
                            *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("came", "went", "cost")],
                            *[F.sum(c).over(whole).alias(f"all_{c}") for c in ("came", "went", "cost", "sold")])
              .withColumn("ends", F.array_sort(F.collect_list("came_by_end").over(whole))))
    run = Window.partitionBy(*by_month).orderBy("moved_at", "movement_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = moves.join(months, by_month).select(
        *PAIR, "ends", "all_came", "all_cost", "qty", "came", "went", moves.cost, is_sale.alias("is_sale"),
        *[(F.col(f"{c}_before") + F.sum(moves[c]).over(run)).alias(f"{c}_end") for c in ("came", "went", "cost")])

    def lot(at, cost, per_unit):
        return F.struct(at.alias("at"), cost.cast("decimal(38,4)").alias("cost"), per_unit.cast("double").alias("per_unit"))

    nothing = F.lit(None).cast("struct<at:bigint,cost:decimal(38,4),per_unit:double>")
    # Beyond the last goods a place costs as much as all goods.
    beyond = F.when(F.col("at") >= F.col("all_came"), lot(F.col("at"), F.col("all_cost"), F.lit(0.0))).otherwise(nothing)
    # Lots are searched among those that came in the same month.
    part = F.size(F.filter("ends", lambda end: end <= F.col("at")))
    lots = (placed.where("qty > 0").withColumn("at", F.col("came_end") - F.col("came"))
            .select(*PAIR, part.alias("part"), "at", F.lit(0).alias("sign"),
                    lot(F.col("at"), F.col("cost_end") - F.col("cost"), F.col("cost").cast("double") / F.col("came")).alias("lot")))
    sales = (placed.where("is_sale").withColumn("side", F.explode(F.array(F.lit(-1), F.lit(1))))
             .withColumn("at", F.when(F.col("side") > 0, F.col("went_end")).otherwise(F.col("went_end") - F.col("went")))
             .select(*PAIR, part.alias("part"), "at", F.col("side").alias("sign"), beyond.alias("lot")))
    totals = F.struct("all_came", "all_went", "all_cost", "all_sold")
    ends = (months.where("number = 1").withColumn("at", F.col("all_went"))
            .select(*PAIR, part.alias("part"), "at", F.lit(2).alias("sign"), beyond.alias("lot"), totals.alias("totals")))
    return lots.unionByName(sales).unionByName(ends, allowMissingColumns=True)


def fifo_stock_valuation(stock_movement: DataFrame, sale_type: int = 150) -> DataFrame:
    """Stock on hand and goods sold per site and unit, valued first in, first out.

    Goods go out in the order in which they came in, even to a movement dated
    earlier; what finds no goods costs nothing.  Copies of a movement count once.
    """
    latest = Window.partitionBy(*PAIR, "part").orderBy("at", F.abs("sign")).rowsBetween(Window.unboundedPreceding, 0)
    found = _lots_and_sales(stock_movement, sale_type).withColumn("lot", F.last("lot", ignorenulls=True).over(latest))
    # The cost up to a place: exact for whole lots, plus a part of the lot that holds it.
    in_lot = (F.col("at") - F.col("lot.at")) * F.col("lot.per_unit")

    def cost(kind, sign):
        return (F.coalesce(F.sum(F.when(kind, F.col("lot.cost") * sign)), F.lit(0)).cast("double")
                + F.coalesce(F.sum(F.when(kind, in_lot * sign)), F.lit(0.0)))

    sums = found.where("sign <> 0").groupBy(*PAIR).agg(
        cost(F.abs("sign") == 1, F.col("sign")).alias("sold_cost"), cost(F.col("sign") == 2, F.lit(1)).alias("taken"),
        F.max("totals").alias("t"))

    def quantity(thousandths):
        return (thousandths.cast("decimal(35,0)") / 1000).cast(QTY)

    left = F.col("t.all_came") - F.col("t.all_went")
    return sums.select(*PAIR, quantity(F.greatest(left, F.lit(0))).alias("stock_qty"),
                       F.when(left > 0, F.col("t.all_cost").cast("double") - F.col("taken")).otherwise(0.0).alias("stock_value"),
                       quantity(F.col("t.all_sold")).alias("sold_qty"), "sold_cost",
                       quantity(F.greatest(-left, F.lit(0))).alias("uncovered_qty"))


def sales_cost_as_of(stock_movement: DataFrame, article_unit: DataFrame, receipt_line: DataFrame,
                     sale_type: int = 150) -> DataFrame:
    """Each sale with the latest purchase price of its article at any site by then; the highest of several at one moment."""
    sales = (stock_movement.where(F.col("movement_type") == sale_type).select("movement_id", "site_id", "unit_id", "moved_at")
             .dropDuplicates(["movement_id"]))
    sales = join_catalogue(sales, article_unit.select("unit_id", "article_id"), "unit_id", "left").select(
        "movement_id", "site_id", "moved_at", "article_id", day_of("moved_at").alias("day"), F.col("moved_at").alias("at"))
    price = F.struct(F.col("line_received_at").alias("priced_at"), price_extension("net_price", "price_factor").alias("purchase_price"))
    prices = (receipt_line.groupBy("article_id", F.col("line_received_at").alias("at")).agg(F.max(price).alias("known"))
              .withColumn("day", day_of("at")))
    # The price known when a day begins stands at its start, so that each day can be searched by itself.
    days = (prices.select("article_id", "day", "known").unionByName(sales.select("article_id", "day").distinct(), allowMissingColumns=True)
            .groupBy("article_id", "day").agg(F.max("known").alias("known")))
    earlier = Window.partitionBy("article_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("article_id", "day", F.max("known").over(earlier).alias("known")).where("known is not null")
    by_then = Window.partitionBy("article_id", "day").orderBy(F.asc_nulls_first("at")).rangeBetween(Window.unboundedPreceding, 0)
    return (sales.unionByName(prices, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
            .withColumn("known", F.max("known").over(by_then)).where("movement_id is not null")
            .select("movement_id", "site_id", "moved_at", "article_id", "known.priced_at", "known.purchase_price"))
