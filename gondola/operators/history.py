"""Dated history of the product tree: each article's place for every day of a period, without a row per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.dates import day_literal, day_of
from gondola.operators.hierarchy import ARTICLE_LEVEL, BOUNDED_HOPS, REPORT_LEVELS, pick_one_link
from gondola.operators.joins import BROADCAST_LIMIT_BYTES, measured_bytes
from gondola.session import checkpoint_root

LEVEL_IDS = [f"level{n}_id" for n in REPORT_LEVELS]


def overlap(first: tuple[str, str], second: tuple[str, str]) -> Column:
    """Two runs of days, both ends included, have a day in common."""
    return (F.col(first[0]) <= F.col(second[1])) & (F.col(second[0]) <= F.col(first[1]))


def link_history(hierarchy_link: DataFrame, first_day, last_day, hierarchy_id: int = 1) -> DataFrame:
    """The chosen link of every child on each day of ``[first_day, last_day]``, as runs of days.

    The bounds of a child's links cut the period into runs on which the same
    links are valid; on each run the link is chosen as on a single run day.
    Returns child_id, from_day, to_day, child_level and parent_id; the last two
    are null on days without a valid link.
    """
    first, last = day_literal(first_day), day_literal(last_day)
    links = hierarchy_link.where((F.col("hierarchy_id") == hierarchy_id) & (day_of("valid_from") <= last)
                                 & (day_of("valid_to") >= first)).select(
        "child_id", "child_level", "parent_id", "valid_from",
        F.greatest(day_of("valid_from"), first).alias("_start"), F.least(day_of("valid_to"), last).alias("_end"),
    ).where("_start <= _end").distinct()
    cuts = links.select("child_id", F.explode(F.array(
        first, "_start", F.date_add("_end", 1), F.date_add(last, 1))).alias("from_day")).distinct()
    following = F.lead("from_day").over(Window.partitionBy("child_id").orderBy("from_day"))
    runs = cuts.withColumn("to_day", F.date_sub(following, 1)).where("to_day is not null")
    valid = runs.withColumnRenamed("child_id", "_child").join(
        links, (F.col("_child") == F.col("child_id")) & overlap(("from_day", "to_day"), ("_start", "_end")), "left")
    return pick_one_link(valid.drop("child_id").withColumnRenamed("_child", "child_id"),
                         ["child_id", "from_day", "to_day"])


def _climb(walked: DataFrame, nodes: DataFrame) -> DataFrame:
    """One hop up: split each run where the node's own link changes, and note the node at its level.

    A path ends at a node without a valid link or one that it has passed
    before.  The first node of a level on the path counts.
    """
    joined = walked.join(nodes, (F.col("_up") == F.col("_node"))
                         & overlap(("from_day", "to_day"), ("_node_from", "_node_to")), "left")
    return joined.select(
        "article_id", F.greatest("from_day", "_node_from").alias("from_day"), F.least("to_day", "_node_to").alias("to_day"),
        *[F.coalesce(name, F.when(F.col("_node_level") == n, F.col("_up"))).alias(name)
          for n, name in zip(REPORT_LEVELS, LEVEL_IDS, strict=True)],
        F.when(~F.array_contains("_passed", F.col("_next")), F.col("_next")).alias("_up"),
        F.when(F.col("_next").isNotNull(), F.array_append("_passed", F.col("_next"))).otherwise(
            F.col("_passed")).alias("_passed"))


def article_classification_history(hierarchy_link: DataFrame, first_day, last_day, hierarchy_id: int = 1) -> DataFrame:
    """Each article's nodes at levels 2 to 7 for every day of ``[first_day, last_day]``.

    One row per article and longest run of days on which all six nodes stay
    the same: article_id, from_day, to_day (both included) and level2_id to
    level7_id, null where a level has no node.  Days without any node are in no
    row.  For any day, the rows that hold it give what
    :func:`gondola.operators.hierarchy.ancestor_at_level` gives for that day.

    The tree is walked once for the whole period, so the work follows the
    number of changes and not the number of days.
    """
    checkpoint_root(hierarchy_link.sparkSession)
    links = link_history(hierarchy_link, first_day, last_day, hierarchy_id).checkpoint()
    parents = links.select(F.col("parent_id").alias("child_id")).distinct()
    nodes = links.join(parents, "child_id", "left_semi").select(
        F.col("child_id").alias("_node"), F.col("from_day").alias("_node_from"), F.col("to_day").alias("_node_to"),
        F.col("child_level").alias("_node_level"), F.col("parent_id").alias("_next")).checkpoint()
    nodes = F.broadcast(nodes) if measured_bytes(nodes) <= BROADCAST_LIMIT_BYTES else nodes
    walked = links.where((F.col("child_level") == ARTICLE_LEVEL) & F.col("parent_id").isNotNull()).select(
        F.col("child_id").alias("article_id"), "from_day", "to_day",
        *[F.lit(None).cast("bigint").alias(name) for name in LEVEL_IDS],
        F.col("parent_id").alias("_up"), F.array("parent_id").alias("_passed"))
    while True:
        for _ in range(BOUNDED_HOPS):
            walked = _climb(walked, nodes)
        walked = walked.checkpoint()
        if walked.where("_up is not null").isEmpty():
            break
    placed = walked.where(F.coalesce(*LEVEL_IDS).isNotNull()).withColumn("_place", F.struct(*LEVEL_IDS))
    by_day = Window.partitionBy("article_id").orderBy("from_day")
    goes_on = (F.date_add(F.lag("to_day").over(by_day), 1) == F.col("from_day")) & F.lag("_place").over(by_day).eqNullSafe(
        F.col("_place"))
    runs = placed.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_day))
    return runs.groupBy("article_id", "_run").agg(
        F.min("from_day").alias("from_day"), F.max("to_day").alias("to_day"), F.first("_place").alias("_place")
    ).select("article_id", "from_day", "to_day", "_place.*")
