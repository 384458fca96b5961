"""Find collocations: phrases whose words co-occur far more often than expected by chance.

A phrase's score is its minimum lift over all two-way splits, where lift is the phrase count divided
by the count expected if the two parts were independent. Each part is at least as frequent as the
phrase, so scoring needs only the frequent phrase table (see `phrase_counts`) and never rescans text.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
    split,
    struct,
)

from tickertrail.llm.phrase_counts import frequent_phrases
from tickertrail.operators.joins import salted_join
from tickertrail.operators.running import top_n_per_group

# The products can overflow 64 bits, so use zero-scale decimals for exact integer arithmetic.
_SCORE_EXPR = "(CAST(a AS DECIMAL(19)) * n * 1000) DIV (CAST(l AS DECIMAL(19)) * r)"


class MiningConfig(NamedTuple):
    """Thresholds for selecting candidate phrases."""

    min_count: int = 100
    max_words: int = 5
    # A phrase is a fragment if a longer candidate covers at least this percentage of its occurrences.
    fragment_percent: int = 100


def mine_collocations(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Run `score_collocations` on a corpus. See `frequent_phrases` for tokenization and edge cases."""
    counts = frequent_phrases(docs, config.min_count, config.max_words)
    return score_collocations(counts, config.fragment_percent)


def score_collocations(counts: DataFrame, fragment_percent: int = 100) -> DataFrame:
    """Score multi-word `frequent_phrases` by their lowest-scoring split, excluding fragments.

    Returns ``lang``, ``phrase``, the phrase count ``a``, the counts ``l`` and ``r`` of the parts to
    the left and right of the split position ``cut``, the language's word count ``n``, and ``score``,
    defined as ``floor(1000 * a * n / (l * r))``. Ties are broken by the earliest split.
    """
    words, cut = col("words"), col("cut")
    splits = (
        counts.withColumn("words", split("phrase", " "))
        .filter(size(words) > 1)
        .withColumn("cut", explode(sequence(lit(1), size(words) - 1)))
        .select(
            "lang",
            "phrase",
            col("count").alias("a"),
            "cut",
            array_join(F.slice(words, 1, cut), " ").alias("head"),
            array_join(F.slice(words, cut + 1, size(words)), " ").alias("tail"),
        )
    )
    # Both sides of these joins are plain shuffles, so AQE can split partitions skewed by common words.
    with_head_counts = splits.join(counts.toDF("lang", "head", "l"), ["lang", "head"])
    with_part_counts = with_head_counts.join(
        counts.toDF("lang", "tail", "r"), ["lang", "tail"]
    )
    totals = (
        counts.filter(col("phrase") == "")
        .groupBy("lang")
        .agg(F.sum("count").alias("n"))
    )
    with_totals = salted_join(with_part_counts, totals, ["lang"], ["phrase"])

    weakest_split = F.min(
        struct(expr(_SCORE_EXPR).alias("score"), "cut", "l", "r", "a", "n")
    )
    candidates = with_totals.groupBy("lang", "phrase").agg(
        weakest_split.alias("weakest")
    )
    non_fragments = candidates.join(
        _max_superphrase_counts(splits), ["lang", "phrase"], "left"
    ).filter(
        col("held").isNull() | (100 * col("held") < fragment_percent * col("weakest.a"))
    )
    score_columns = [f"weakest.{name}" for name in ("a", "l", "r", "n", "score", "cut")]
    return non_fragments.select("lang", "phrase", *score_columns)


def top_collocations(collocations: DataFrame, per_lang: int) -> DataFrame:
    """Return the top ``per_lang`` collocations for each language, with a 1-based ``rank``.

    Rows are ranked by descending score, then descending count, then phrase in UTF-8 byte order.
    """
    ranked = top_n_per_group(
        collocations, ["lang"], [desc("score"), desc("a"), "phrase"], per_lang
    )
    rank = col("place").cast("bigint").alias("rank")
    return ranked.select("lang", rank, *collocations.drop("lang").columns)


def _max_superphrase_counts(splits: DataFrame) -> DataFrame:
    """For each phrase, return the highest count of any longer candidate containing it, as ``held``.

    Checking prefixes and suffixes is sufficient: a candidate with the phrase in the middle has a
    subphrase that starts or ends with it and is at least as frequent.
    """
    subphrases = splits.select(
        "lang", explode(array("head", "tail")).alias("phrase"), "a"
    )
    return (
        subphrases.filter(col("phrase").contains(" "))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("held"))
    )
