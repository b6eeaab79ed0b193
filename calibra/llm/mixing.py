"""Mixing the sources of a corpus to target weights by systematic sampling.

Within a source every document is expected the same number of times. Documents are laid
out one after another, each as long as its expected copies, and a document is emitted
once for every whole number that it crosses, counted from a random offset. The layout
follows the sizes of the documents, so the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calibra.session import cut_lineage
from calibra.sources.tables import load

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``sizes`` (source, source_size) with the number of words to take, ``target``.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share ``total``
    times all words. No target exceeds ``most`` times its source; what is cut off is shared
    again by weight among the others until nothing is above.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(x)) for x in weights)), (place % len(weights) + 1).cast("int"))
    # sources reach their limit in the order of size to weight, so running sums find the level
    full = Window.orderBy("fill", "source")
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("limits_before", F.coalesce(F.sum("limit").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weights_from", F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
    )
    everything = Window.partitionBy()
    wanted = total * F.sum("source_size").over(everything)
    level = (wanted - F.col("limits_before")) / F.col("weights_from")
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("level").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("weight") * F.col("level"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17,
    bucket_rows: int = 50_000, keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` (columns ``keep``) with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix holds the document: 0, 1 or 2. Sizes are words between
    white space; NULL and empty texts have size 0, are laid out like others and add no words.
    A NULL source is a source of its own. Rows that are alike in key, size and source may
    change places. Reruns on the same rows agree. Input columns named like a result are
    replaced.
    """
    names = docs.columns if keep is None else keep
    own = [n for n in names if n.lower() not in ("size", "source_size", "target", "copies")]
    placed = _lay_out(docs, own, key, text, source, seed, bucket_rows, slim_rows=keep is not None)
    return placed.select("document.*", "size", "source_size", "target", "copies")


def _lay_out(
    docs: DataFrame, names: list[str], key: str, text: str, source: str, seed: int, bucket_rows: int, slim_rows: bool
) -> DataFrame:
    """The columns ``names`` of each row packed as ``document``, beside what the mix does with it.

    With ``slim_rows`` they are written once; otherwise the texts are read a second time.
    """
    packed = docs.select(
        F.struct(*names).alias("document"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.col(key).cast("string"), F.lit(seed)).alias("place"),
    )
    # large sources are laid out in buckets of bounded size, one after another
    slim = packed = cut_lineage(packed) if slim_rows else packed
    if not slim_rows:
        slim = packed.select("source", "size", "place")
    n_buckets = max(1, slim.count() // bucket_rows)
    bucket = F.pmod("place", F.lit(n_buckets)).cast("int")
    buckets = cut_lineage(
        slim.groupBy("source", bucket.alias("bucket")).agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")))
    offsets = (
        buckets.withColumn("rows_before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
        .select(
            F.col("source").alias("bucket_source"), F.col("bucket").alias("bucket_number"),
            "rows_before", "source_size", "target",
        )
    )
    inside = Window.partitionBy("source", "bucket").orderBy("size", "place")
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    start = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 20)) + 0.5) / (1 << 20)
    return (
        packed.withColumn("bucket", bucket).withColumn("row", F.row_number().over(inside))
        .join(
            offsets,
            F.col("source").eqNullSafe(F.col("bucket_source")) & (F.col("bucket") == F.col("bucket_number")),
        )
        .withColumn("row", F.col("row") + F.col("rows_before"))
        .withColumn("copies", F.floor(expected * F.col("row") + start) - F.floor(expected * (F.col("row") - 1) + start))
    )


def draw_mix(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17,
    bucket_rows: int = 50_000,
) -> DataFrame:
    """The mixed corpus: every document as often as it was drawn, numbered in ``copy`` from 1.

    All columns of ``docs`` keep their values, whatever their names; only an input column
    named ``copy`` is replaced.
    """
    own = [n for n in docs.columns if n.lower() != "copy"]
    drawn = _lay_out(docs, own, key, text, source, seed, bucket_rows, slim_rows=False).where("copies > 0")
    return drawn.select("document.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its size, the target of its source and the words that the mix takes."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, keep=["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("bigint").alias("taken")
    )
