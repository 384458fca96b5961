"""Five-stage pipeline that builds a training mix from raw documents.

    spark-submit corpus_pipeline.py mix DATA OUTPUT [--ledger LEDGER]
    spark-submit corpus_pipeline.py ablate LEDGER

``DATA`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage's output is
materialized as Parquet and read back by the next, so losing an executor only reruns its tasks. The
optional quality ledger can be used later to measure how much data each rule and policy removes,
without rereading any text.

Every stage treats null text as empty, processes long text without truncation, handles duplicate
rows identically, and returns empty output for empty input. Other columns pass through, except for
one named ``copy``, which the last stage overwrites. Rows with a null ``doc_id`` are filtered and
mixed, but never compared with other documents.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, length, lit, regexp_count, size

from tickertrail.llm.decontamination import drop_contaminated, with_long_lines
from tickertrail.llm.frames import pack_rows, unpack_rows
from tickertrail.llm.jaccard_join import drop_near_duplicates
from tickertrail.llm.line_templates import remove_template_lines
from tickertrail.llm.mixing import round_robin_weights, mix_documents
from tickertrail.llm.quality import (
    MIN_WORDS,
    keep_good_documents,
    policy_yields,
    rule_ablation,
)
from tickertrail.llm.queries import (
    SOURCE_WEIGHTS,
    MIN_BENCHMARK_ITEM_WORDS,
    limit_arrow_batch_size,
    read_table,
)
from tickertrail.llm.words import WORD_PATTERN
from tickertrail.session import create_session_builder
from tickertrail.sources.scratch import materialize, release_materialized


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Keep documents that pass the current quality policy. Empty texts always fail it."""
    limit_arrow_batch_size(spark)
    return keep_good_documents(docs, ledger_path=ledger_path)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates and update ``n_chars``.

    Documents that fall below ``MIN_WORDS`` as a result are treated as boilerplate and dropped.
    """
    cleaned_df = remove_template_lines(pack_rows(docs, col("doc_id"), col("text")))
    is_long_enough = regexp_count("text", lit(WORD_PATTERN)) >= MIN_WORDS
    filtered_df = cleaned_df.filter((size("dropped_lines") == 0) | is_long_enough)
    return unpack_rows(
        filtered_df, text=col("text"), n_chars=length("text").cast("bigint")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an exact or fuzzy match for a benchmark item or one of its long lines."""
    benchmark_df = with_long_lines(read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(
        docs, benchmark_df, min_item_words=MIN_BENCHMARK_ITEM_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, with one row per ``copy``."""
    return mix_documents(docs, round_robin_weights(SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Build the training mix from ``sf_dir``, optionally writing the quality ledger."""
    stages = dict(STAGES) | {
        "quality_rules": partial(filter_by_quality, ledger_path=ledger_path)
    }
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for stage in stages.values():
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main(argv: list[str] | None = None) -> None:
    """Write the mix to a new directory as Parquet, or print an ablation report from a ledger."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    mix_parser = subparsers.add_parser("mix", help="run the stages")
    mix_parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    mix_parser.add_argument("output", help="new folder for the mix")
    mix_parser.add_argument(
        "--ledger", help="new folder for each document's measurements and failures"
    )
    ablate_parser = subparsers.add_parser(
        "ablate", help="show what each quality rule and policy costs"
    )
    ablate_parser.add_argument("ledger", help="folder of a stored ledger")
    args = parser.parse_args(argv)

    spark = create_session_builder().getOrCreate()
    if args.command == "mix":
        run(spark, args.data, args.ledger).write.parquet(args.output)
    else:
        ledger_df = spark.read.parquet(args.ledger)
        rule_ablation(ledger_df).orderBy(desc("n_failed"), "rule").show(
            64, truncate=False
        )
        policy_yields(ledger_df).orderBy("version").show()


if __name__ == "__main__":
    main()
