"""The command line: shard a corpus, check its shards, whiten embeddings or mine collocations."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tickertrail.llm import whitening
from tickertrail.llm.collocations import (
    MiningConfig,
    score_collocations,
    top_collocations,
)
from tickertrail.llm.phrase_counts import frequent_phrases
from tickertrail.llm.queries import N_COMPONENTS, N_SHARDS, limit_arrow_batch_size
from tickertrail.llm.shard_files import find_damaged_files, publish_shards
from tickertrail.llm.sharding import shard_stored_documents
from tickertrail.session import create_session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    spark = create_session_builder().getOrCreate()
    limit_arrow_batch_size(spark)
    arguments.run(spark, arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickertrail.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    shard = subparsers.add_parser(
        "shard", help="shuffle rows into shards of equal sizes"
    )
    _add_path_arguments(shard)
    shard.add_argument("--shards", type=int, default=N_SHARDS)
    shard.add_argument(
        "--seed", type=int, default=0, help="take another for each epoch"
    )
    shard.set_defaults(run=_run_shard)

    verify = subparsers.add_parser(
        "verify", help="hold a folder of shards against its manifest"
    )
    verify.add_argument("folder")
    verify.set_defaults(run=_run_verify)

    whiten = subparsers.add_parser("whiten", help="whiten the column embedding")
    _add_path_arguments(whiten)
    fit_options = whiten.add_mutually_exclusive_group()
    fit_options.add_argument(
        "--components", type=int, default=N_COMPONENTS, help="for a new fit"
    )
    fit_options.add_argument(
        "--fit", help="the stored fit of an earlier run, to apply as it is"
    )
    whiten.set_defaults(run=_run_whiten)

    collocations = subparsers.add_parser(
        "collocations", help="count and score the frequent phrases"
    )
    _add_path_arguments(collocations)
    collocations.add_argument("--min-count", type=int, default=MiningConfig().min_count)
    collocations.add_argument("--max-words", type=int, default=MiningConfig().max_words)
    collocations.add_argument(
        "--per-lang", type=int, help="rank and keep so many; by default keep all"
    )
    collocations.set_defaults(run=_run_collocations)
    return parser


def _add_path_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="Parquet file or folder")
    parser.add_argument("output", help="new folder for everything that is written")


def _run_shard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    docs = spark.read.parquet(arguments.input)
    sharded = shard_stored_documents(docs, arguments.shards, arguments.seed)
    manifest = publish_shards(sharded, arguments.output)
    n_files, n_rows = manifest.agg(count("*"), zeroifnull(F.sum("n_rows"))).first()
    print(f"Wrote {n_rows} rows in {n_files} files to {arguments.output}")


def _run_verify(spark: SparkSession, arguments: argparse.Namespace) -> None:
    damaged = (
        find_damaged_files(spark, arguments.folder).orderBy("shard", "file").collect()
    )
    if damaged:
        sys.exit(
            "\n".join(
                f"{fault}: shard={shard}/{file}" for shard, file, fault in damaged
            )
        )
    print("Every file agrees with the manifest")


def _run_whiten(spark: SparkSession, arguments: argparse.Namespace) -> None:
    embeddings = spark.read.parquet(arguments.input)
    if arguments.fit:
        model = whitening.read_whitening(spark, arguments.fit)
    else:
        model = whitening.fit_whitening(embeddings, arguments.components)
        whitening.write_whitening(spark, model, f"{arguments.output}/fit")
    path = f"{arguments.output}/embeddings"
    whitening.whiten(embeddings, model).write.parquet(path)
    print(f"Whitened {spark.read.parquet(path).count()} of {embeddings.count()} rows")
    print(
        f"{len(model.variances)} components explain {model.explained.sum():.1%} of the variance"
    )


def _run_collocations(spark: SparkSession, arguments: argparse.Namespace) -> None:
    docs = spark.read.parquet(arguments.input)
    counts = frequent_phrases(docs, arguments.min_count, arguments.max_words)
    counts.write.parquet(f"{arguments.output}/phrase_counts")
    scored = score_collocations(counts)
    if arguments.per_lang is not None:
        scored = top_collocations(scored, arguments.per_lang)
    scored.write.parquet(f"{arguments.output}/collocations")
