"""Products that may be listed twice under slightly different names.

Comparing all pairs of names is out of reach for a large catalogue.  One edit spoils at most
three of a name's three-character pieces, so two names within ``k`` edits share one of their
``3k + 1`` rarest pieces, at places at most ``k`` apart.  Only names that meet on such a piece
are compared in full.  The words that half the catalogue uses are never among the rarest.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3
#: Put around a name so that its ends have pieces of their own.
EDGE = "\u0001"


def plain_name(name: Column) -> Column:
    """Lower case, with every run of white space as one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def _edits(length: Column, share: Fraction) -> Column:
    """The edits allowed for a longer name of this length, in whole numbers throughout."""
    return F.floor(length * share.numerator / F.lit(share.denominator)).cast("int")


def name_matches(products: DataFrame, max_share: str = "0.2") -> DataFrame:
    """Every pair of products whose names differ by few edits, with the number of edits.

    ``products`` has one row per product.  A pair may differ by ``max_share`` of the longer
    name's characters.  Equal names are compared once, however many products carry them.
    """
    share = Fraction(max_share)
    if not 0 <= share < 1:
        raise ValueError("max_share must be at least 0 and below 1")
    # Many edits can spoil every long piece, so larger shares need shorter ones.
    piece = min(PIECE, int(1 / share)) if share else PIECE
    listed = (products.select("product_id", plain_name(F.col("product_name")).alias("name"))
              .where(F.length("name") > 0))
    names = (listed.groupBy("name").agg(F.min("product_id").alias("id"))
             .withColumn("size", F.length("name")))

    edge = F.lit(EDGE * (piece - 1))
    padded = F.concat(edge, F.col("name"), edge)
    pieces = names.select("id", "size", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.col("size") + piece - 1),
        lambda i: F.substring(padded, i, F.lit(piece)))).alias("at", "piece"))
    uses = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))
    rarest_first = (pieces.join(uses, "piece").groupBy("id", "size")
                    .agg(F.array_sort(F.collect_list(F.struct("uses", "piece", "at"))).alias("pieces")))

    def probes(allowed: Column) -> DataFrame:
        return (rarest_first.select("id", "size", F.explode(
            F.slice("pieces", F.lit(1), allowed * piece + 1)).alias("p"))
            .select("id", "size", "p.piece", "p.at"))

    longer = probes(_edits(F.col("size"), share)).alias("b")
    # The longest partner of a name has size / (1 - share) characters.
    shorter = probes(_edits(F.col("size"), share / (1 - share))).alias("a")
    a_size, b_size, allowed = F.col("a.size"), F.col("b.size"), _edits(F.col("b.size"), share)
    in_order = (a_size < b_size) | ((a_size == b_size) & (F.col("a.id") < F.col("b.id")))
    # Long names meet on many pieces, so pairs are made distinct before any is compared.
    met = shorter.join(longer, (F.col("a.piece") == F.col("b.piece")) & in_order
                       & (b_size - a_size <= allowed)
                       & (F.abs(F.col("a.at") - F.col("b.at")) <= allowed)).select(
        F.col("a.id").alias("id"), F.col("b.id").alias("other_id")).distinct()
    other = names.select(F.col("id").alias("other_id"), F.col("name").alias("other"),
                         _edits(F.col("size"), share).alias("allowed"))
    near = (met.join(names.select("id", "name"), "id").join(other, "other_id")
            .withColumn("distance", F.levenshtein("name", "other"))
            .where(F.col("distance") <= F.col("allowed")).select("name", "other", "distance"))

    same = listed.alias("x").join(listed.alias("y"), "name").where("x.product_id < y.product_id").select(
        F.col("x.product_id"), F.col("y.product_id").alias("other_id"), F.lit(0).alias("distance"))
    others = listed.select(F.col("product_id").alias("_other_id"), F.col("name").alias("other"))
    different = near.join(listed, "name").join(others, "other").select(
        F.least("product_id", "_other_id").alias("product_id"),
        F.greatest("product_id", "_other_id").alias("other_id"), "distance")
    return same.unionByName(different)
