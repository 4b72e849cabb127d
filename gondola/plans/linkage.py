"""Vendor records whose names are the same or nearly so."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gondola.functions.charset import decode_utf8_or_latin1

GRAM = 2


@F.pandas_udf(StringType())
def _without_accents(names):
    """Canonical decomposition without nonspacing marks."""
    import unicodedata

    return names.map(lambda name: None if name is None else "".join(
        c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn"))


def plain_name(name: Column) -> Column:
    """Lower case without accents, with single spaces inside and none outside."""
    return F.trim(F.regexp_replace(_without_accents(F.lower(name)), r"(?U)\s+", " "))


def similar_names(names: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of different values of ``name`` at most ``max_distance`` edits apart, with their distance.

    An edit changes at most two of a name's letter pairs, so two such names
    share one of the rarest pairs of each, a few more than the edits can
    change.  Names with too few pairs for that are compared with each other.
    """
    marked = F.concat(F.lit("\u0001"), "name", F.lit("\u0001"))
    grams = names.select("name", F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("name") + 1), lambda i: F.substring(marked, i, F.lit(GRAM))))).alias("gram"))
    counts = grams.groupBy("gram").count()
    changed = GRAM * max_distance
    rarest = Window.partitionBy("name").orderBy("count", "gram")
    keys = (grams.join(counts, "gram").withColumn("rank", F.row_number().over(rarest)).where(F.col("rank") <= changed + 1)
            .select("name", "gram"))
    short = grams.groupBy("name").count().where(F.col("count") <= changed).select("name", F.lit("").alias("gram"))
    keys = keys.union(short)
    other = keys.withColumnRenamed("name", "other")
    distance = F.levenshtein("name", "other", max_distance)
    return (keys.join(other, "gram").where((F.col("name") < F.col("other"))
                                           & (F.abs(F.length("name") - F.length("other")) <= max_distance))
            .select("name", "other").distinct().withColumn("distance", distance).where("distance >= 0"))


def vendor_record_linkage(vendor_master: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of vendors whose names differ by at most ``max_distance`` letters; case, accents and spacing don't count."""
    vendors = vendor_master.select("vendor_id", "vendor_code", plain_name(decode_utf8_or_latin1("vendor_name")).alias("name")).where(
        "name <> ''")
    near = similar_names(vendors.select("name").distinct(), max_distance)
    same = vendors.select("name").distinct().select("name", F.col("name").alias("other"), F.lit(0).alias("distance"))
    both = near.union(same).union(near.select("other", "name", "distance"))
    others = vendors.select(*[F.col(c).alias(f"other_{c}") for c in vendors.columns])
    return (vendors.join(both, "name").join(others, F.col("other") == F.col("other_name")).where("vendor_id < other_vendor_id")
            .select("vendor_id", "other_vendor_id", "vendor_code", "other_vendor_code", F.col("distance").cast("int")))
