"""Two prefix filters that prune most sets and pairs with no false negatives.

Given a global ordering of shingles, if two sets share `o` shingles, the k-th shared shingle is among the first
`size - o + k` of each set. Sets with Jaccard similarity `t` share at least `t` times the size of the larger set.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.frames import join_groups
from wardhouse.operators.joins import hint_shuffle_join
from wardhouse.sources.scratch import Scratch

# The head extends the minimal prefix so that heads of matching sets share at least `t * size / _HEAD_MARGIN` shingles.
_HEAD_MARGIN = 9


def head_length(size: int, percent: int) -> int:
    """Return the length of a set's head, the prefix of its smallest hashes. At 75% this is a third of the set."""
    return size - size * percent * (_HEAD_MARGIN - 1) // (100 * _HEAD_MARGIN)


def flag_candidates(df: DataFrame, percent: int) -> DataFrame:
    """Replace `row` and `head` with `is_suspect`, true if the head overlaps other heads enough to allow a match.

    This filter uses hash order, so it needs no shingle frequencies and shuffles only the heads, in one aggregation.
    """
    postings = df.select("row", F.explode("head").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.min("row").alias("row"), F.count("*").alias("holders")
    )
    unshared_counts = (
        frequencies.filter(F.col("holders") == 1)
        .groupBy("row")
        .agg(F.count("*").alias("private"))
    )
    sizes = df.withColumn("head", F.size("head")).join(
        hint_shuffle_join(unshared_counts), "row", "left"
    )
    shared_count = F.col("head") - F.zeroifnull("private")
    is_candidate = (shared_count > 0) & (
        100 * _HEAD_MARGIN * shared_count >= percent * F.col("n_shingles")
    )
    return sizes.withColumn("is_suspect", is_candidate).drop("row", "head", "private")


def bucket_entries(scratch: Scratch, sets: DataFrame, percent: int) -> DataFrame:
    """Return `bucket`, `node`, `size` and `rest` such that any two matching sets share a bucket.

    Shingles are ordered by ascending document frequency, so the bucket for a common passage contains only documents
    that consist mostly of that passage. Shingles that occur in exactly the same sets form one bucket. `rest` counts
    a set's shingles from that bucket onward: an upper bound on the overlap of any pair whose first shared bucket it is.
    """
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("bucket")
    )
    shared_postings = join_groups(
        scratch,
        postings,
        frequencies.filter(F.col("holders") > 1),
        "shingle",
        "holders",
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    return (
        shared_postings.groupBy("node", "holders", "bucket")
        .count()
        .join(hint_shuffle_join(sets.select("node", "size")), "node")
        .select(
            "bucket",
            "node",
            "size",
            F.sum("count").over(by_frequency_desc).alias("rest"),
        )
        .filter(100 * F.col("rest") >= percent * F.col("size"))
    )


def can_be_smaller_side(percent: int) -> Column:
    """Check whether an entry has enough remaining shingles to match a set of the same size.

    At least one side of every matching pair satisfies this condition.
    """
    return (100 + percent) * F.col("rest") >= 2 * percent * F.col("size")
