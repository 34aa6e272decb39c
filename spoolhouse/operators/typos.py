"""Match strings at edit distance one using wildcard patterns instead of comparing all pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_LENGTH = 128


def single_edit_links(texts_df: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` connecting strings one edit apart in distinct ``(node, text)`` rows.

    Each string is indexed by every pattern formed by replacing a character with a wildcard or
    inserting one. Two strings share a pattern if and only if they differ by one insertion, deletion
    or substitution. Strings sharing a pattern link to its minimum node instead of to each other,
    which gives the same connected components with a linear number of edges. They differ only at
    the wildcard, so the number of strings per pattern is at most the alphabet size plus one.
    """
    # Repartition before the explode, which produces two rows per character.
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    patterns_df = _wildcard_patterns(texts_df.repartition(num_partitions, "node"))
    min_node = F.min("node").over(Window.partitionBy("pattern", "check"))
    return patterns_df.select(min_node.alias("a"), F.col("node").alias("b")).where(
        "a != b"
    )


def _wildcard_patterns(texts_df: DataFrame) -> DataFrame:
    """Encode each pattern as two 64-bit hashes, hashing text outside the wildcard's block once."""
    length = F.length("text")
    width = F.col("width")
    start = F.col("start")
    block_width = F.least(width - start, F.lit(_BLOCK_LENGTH))
    outer_parts = [
        width,
        F.left("text", start),
        F.right("text", width - start - block_width),
    ]
    blocks_df = (
        texts_df.withColumn("width", F.explode(F.array(length, length + 1)))
        .where(width > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), width - 1, F.lit(_BLOCK_LENGTH)))
        )
        .select(
            "node",
            F.xxhash64(*outer_parts).alias("outside"),
            F.xxhash64(start, *outer_parts).alias("outside_check"),
            F.substring("text", start + 1, block_width - (width - length)).alias(
                "block"
            ),
            block_width.alias("span"),
        )
    )
    offset = F.col("place")
    inner_parts = [
        offset,
        F.left("block", offset),
        F.right("block", F.col("span") - 1 - offset),
    ]
    return blocks_df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        "node",
        F.xxhash64("outside", *inner_parts).alias("pattern"),
        F.xxhash64("outside_check", *inner_parts).alias("check"),
    )
