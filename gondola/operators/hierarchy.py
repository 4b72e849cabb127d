"""Product-tree walks over dated parent links.

``hierarchy_link`` holds one row per (child, parent, validity).  On a run day
each child keeps one chosen valid link: the latest ``valid_from``, then the
lowest ``parent_id``.  Walking chosen links upward gives every ancestor of a
node or article; levels are the ``child_level`` of each ancestor's own link.

The tree is catalogue-sized (it does not grow with fact volume), so the walk
is a handful of distributed self-joins in one plan, materialised once with
``checkpoint()`` in the shared checkpoint folder and reused by later joins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.dates import valid_on_day
from gondola.operators.joins import BROADCAST_LIMIT_BYTES, measured_bytes
from gondola.session import checkpoint_root

ARTICLE_LEVEL = 8
REPORT_LEVELS = (2, 3, 4, 5, 6, 7)


def chosen_links(hierarchy_link: DataFrame, as_of, hierarchy_id: int = 1) -> DataFrame:
    """One valid link per child on the run day: ``(child_id, child_level, parent_id)``."""
    valid = hierarchy_link.where(
        (F.col("hierarchy_id") == hierarchy_id) & valid_on_day("valid_from", "valid_to", as_of)
    )
    return pick_one_link(valid, ["child_id"])


def pick_one_link(valid: DataFrame, keys: list[str]) -> DataFrame:
    """Among valid links per key, the latest ``valid_from`` then the lowest ``parent_id``."""
    order = Window.partitionBy(*keys).orderBy(
        F.col("valid_from").desc(), F.col("parent_id").asc_nulls_last()
    )
    return (
        valid.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select(*keys, "child_level", "parent_id")
    )


# Hops walked in one plan before checking for deeper paths: a well-formed tree
# has levels 1..8, so seven hops reach the root from any article.
BOUNDED_HOPS = 8


def _extend(frontier: DataFrame, up: DataFrame, n: int) -> DataFrame:
    return frontier.join(up, frontier.ancestor_id == up._via).select(
        "descendant_id", F.col("_next").alias("ancestor_id"), F.lit(n).alias("distance"))


def _walk(edges: DataFrame) -> DataFrame:
    """Transitive closure of ``edges`` (child_id, parent_id) with shortest distances.

    Each child has one chosen link, so its ancestors form one path: a row per
    child carries the ancestors ``_a1 .. _a9`` as columns, each added by a left
    join of the previous one to the links.  The links are catalogue-sized;
    when their measured size allows they are broadcast and the whole chain
    runs map-side without a shuffle.  Eight hops cover every well-formed path;
    the ninth reveals whether any path goes further.  The result is
    checkpointed once to the shared folder: it is read by several later
    joins.  Only when a deeper path exists (faulty levels or a cycle) does a
    semi-naive loop extend the pairs first found in the previous step until a
    step finds nothing new.
    """
    checkpoint_root(edges.sparkSession)
    up = edges.where(F.col("parent_id").isNotNull()).select(
        F.col("child_id").alias("_via"), F.col("parent_id").alias("_next")
    )
    step = F.broadcast(up) if measured_bytes(up) <= BROADCAST_LIMIT_BYTES else up
    wide = up.select(F.col("_via").alias("descendant_id"), F.col("_next").alias("_a1"))
    for n in range(2, BOUNDED_HOPS + 2):
        nxt = step.select(F.col("_via").alias(f"_a{n - 1}"), F.col("_next").alias(f"_a{n}"))
        wide = wide.join(nxt, f"_a{n - 1}", "left")
    hops = F.array(*[
        F.struct(F.col(f"_a{n}").alias("ancestor_id"), F.lit(n).alias("distance"))
        for n in range(1, BOUNDED_HOPS + 2)
    ])
    walked = (
        wide.select("descendant_id", F.explode(hops).alias("_hop"))
        .select("descendant_id", "_hop.ancestor_id", "_hop.distance")
        .where(F.col("ancestor_id").isNotNull())
    )
    pair = ["descendant_id", "ancestor_id"]
    walked = walked.checkpoint()
    closure = walked.where(F.col("distance") <= BOUNDED_HOPS).groupBy(*pair).agg(
        F.min("distance").alias("distance"))
    frontier = walked.where(F.col("distance") == BOUNDED_HOPS + 1)
    if frontier.isEmpty():
        return closure
    closure = closure.checkpoint()
    n = BOUNDED_HOPS
    new = frontier.join(closure, pair, "left_anti").dropDuplicates(pair).checkpoint()
    while not new.isEmpty():
        closure = closure.unionByName(new).checkpoint()
        n += 1
        new = (
            _extend(new, up, n + 1)
            .join(closure, pair, "left_anti")
            .dropDuplicates(pair)
            .checkpoint()
        )
    return closure


def hierarchy_closure(hierarchy_link: DataFrame, as_of, hierarchy_id: int = 1) -> DataFrame:
    """All (descendant, ancestor) pairs reached through chosen valid links, with distance."""
    links = chosen_links(hierarchy_link, as_of, hierarchy_id)
    return _walk(links).select(
        "descendant_id", "ancestor_id", F.col("distance").cast("int")
    )


def _levels_from_closure(closure: DataFrame, links: DataFrame) -> DataFrame:
    articles = links.where(F.col("child_level") == ARTICLE_LEVEL).select(
        F.col("child_id").alias("article_id")
    )
    node_level = links.select(F.col("child_id").alias("ancestor_id"),
                              F.col("child_level").alias("level"))
    reached = (
        closure.withColumnRenamed("descendant_id", "article_id")
        .join(articles, "article_id", "left_semi")
        .join(node_level, "ancestor_id")
        .where(F.col("level").isin(*REPORT_LEVELS))
    )
    nearest = Window.partitionBy("article_id", "level").orderBy("distance", "ancestor_id")
    return (
        reached.withColumn("_rank", F.row_number().over(nearest))
        .where(F.col("_rank") == 1)
        .select("article_id", F.col("level").cast("int"),
                F.col("ancestor_id").alias("node_id"))
    )


# Materialised ancestor tables of this process, by input files and run day:
# every report of a run resolves the same tree on the same day, so the walk
# is done (and written to the shared checkpoint folder) once per run.
_ANCESTORS: dict[tuple, DataFrame] = {}


def _input_key(df: DataFrame) -> tuple:
    files = []
    for uri in sorted(df.inputFiles()):
        path = uri[len("file:"):] if uri.startswith("file:") else uri
        try:
            st = os.stat(path)
            files.append((uri, st.st_size, st.st_mtime_ns))
        except OSError:
            files.append((uri,))
    return (df.semanticHash(), tuple(files))


def ancestor_at_level(hierarchy_link: DataFrame, as_of, hierarchy_id: int = 1) -> DataFrame:
    """For each article, its node at each level 2..7 on the run day: ``(article_id, level, node_id)``.

    Levels skipped by the path, or above a break in it, give no row.  Should a
    faulty path pass two nodes of one level, the nearest one is kept.
    """
    spark = hierarchy_link.sparkSession
    checkpoint_root(spark)
    key = (id(spark), _input_key(hierarchy_link), str(as_of), hierarchy_id)
    if key not in _ANCESTORS:
        links = chosen_links(hierarchy_link, as_of, hierarchy_id).checkpoint()
        found = _levels_from_closure(_walk(links), links).checkpoint()
        # Without files, as from a database, a change of the tree could not be noticed.
        if not hierarchy_link.inputFiles():
            return found
        _ANCESTORS[key] = found
    return _ANCESTORS[key]


def hierarchy_level_check(hierarchy_link: DataFrame, as_of, hierarchy_id: int = 1) -> DataFrame:
    """Objects whose stored level differs from their depth below the root (null when the walk breaks)."""
    links = chosen_links(hierarchy_link, as_of, hierarchy_id)
    closure = _walk(links)
    roots = links.where(F.col("parent_id").isNull()).select(F.col("child_id").alias("ancestor_id"))
    # Depth: 1 for a root; else 1 + distance to the first ancestor whose chosen link has no parent.
    to_root = (
        closure.join(roots, "ancestor_id")
        .groupBy("descendant_id")
        .agg(F.min("distance").alias("distance"))
    )
    return (
        links.join(to_root, links.child_id == to_root.descendant_id, "left")
        .select(
            "child_id",
            F.col("child_level").cast("int").alias("child_level"),
            F.when(F.col("parent_id").isNull(), F.lit(1))
            .otherwise(F.col("distance") + 1).cast("int").alias("depth"),
        )
        .where(F.col("depth").isNull() | (F.col("depth") != F.col("child_level")))
    )


def node_code_lookup(hierarchy_link: DataFrame, node_ids: DataFrame, hierarchy_id: int = 1) -> DataFrame:
    """External code of each node id: the row with the latest ``valid_from``, then the smallest code.

    Validity plays no part; one output row per input id, null when unknown.
    """
    order = Window.partitionBy("child_id").orderBy(F.col("valid_from").desc(), F.col("child_code").asc())
    codes = (
        hierarchy_link.where(F.col("hierarchy_id") == hierarchy_id)
        .select("child_id", "child_code", "valid_from")
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select(F.col("child_id").alias("node_id"), F.col("child_code").alias("node_code"))
    )
    return node_ids.select("node_id").distinct().join(codes, "node_id", "left")


__all__ = [
    "chosen_links", "hierarchy_closure", "ancestor_at_level", "hierarchy_level_check", "node_code_lookup",
]
