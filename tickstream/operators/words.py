"""Word counts, sentiment scoring and integer sorting for lines of text.

Lines are tokenized on single spaces, and empty tokens count as words. Case, punctuation,
tabs and Unicode are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.operators.ordered import (
    replicate_rows,
    get_top_n_per_group,
    with_running_total,
)
from tickstream.sources.workspace import materialize_and_measure

# At most 18 digits, so the value always fits in 64 bits.
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def explode_words(line: Column | str = "line") -> Column:
    """Explode ``line`` into a ``word`` column with one row per word. Null lines yield no rows."""
    return F.explode(F.split(line, " ")).alias("word")


def count_words(df: DataFrame, column: str) -> DataFrame:
    """Count the ``occurrences`` of each word in ``column``, which may hold multiline text."""
    single_line = F.replace(F.col(column), F.lit("\n"), F.lit(" "))
    return (
        df.select(explode_words(single_line))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )


def count_words_per_interval(lines_df: DataFrame, interval: str) -> DataFrame:
    """Count word ``occurrences`` per tumbling window of arrival time. Supports streaming input."""
    return (
        lines_df.select("arrived_at", explode_words())
        .groupBy(F.window("arrived_at", interval), "word")
        .agg(F.count("*").alias("occurrences"))
        .select(F.col("window.start").alias("interval_start"), "word", "occurrences")
    )


def happiest_words(
    counts_df: DataFrame, scores_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top words per ``interval_start``, ranked by score times ``occurrences``.

    Each scored entry in the word list is ranked separately, so a word listed twice can appear
    twice. Only a word's ``top_n`` highest scores are joined, since the rest cannot qualify.
    """
    top_scores_df = get_top_n_per_group(
        scores_df.dropna(), ["word"], [F.desc("score")], top_n
    )
    happiness = F.col("score") * F.col("occurrences")
    scored_df = counts_df.join(top_scores_df.drop("place"), "word").withColumn(
        "happiness", happiness
    )
    order_by = [F.desc("happiness"), F.asc("word")]
    return get_top_n_per_group(scored_df, ["interval_start"], order_by, top_n).select(
        "interval_start", "place", "word", "occurrences", "happiness"
    )


def sort_integers(lines_df: DataFrame) -> DataFrame:
    """Return each integer token as ``number``, with its ascending sort position in ``place``.

    Only distinct values are sorted, in range partitions that are numbered in parallel.
    Duplicates are restored afterwards, so a very frequent value does not cause skew.
    """
    counts_df = (
        lines_df.select(explode_words())
        .filter(F.col("word").rlike(_INTEGER_PATTERN))
        .groupBy(F.col("word").cast("bigint").alias("number"))
        .agg(F.count("*").alias("copies"))
    )
    copies = F.col("copies")
    # Range bounds are sampled, so materialize the partition assignment before reading it twice.
    partitioned_df, duplicate_count = materialize_and_measure(
        counts_df.repartitionByRange("number").withColumn(
            "range_no", F.spark_partition_id()
        ),
        F.sum(copies - 1),
    )
    running_totals_df = with_running_total(
        partitioned_df, [], "number", copies, F.col("range_no"), "last_place"
    )
    return replicate_rows(running_totals_df, copies, "copy_no", duplicate_count).select(
        (F.col("last_place") - F.col("copy_no")).alias("place"), "number"
    )
