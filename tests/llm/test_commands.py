"""Test that CLI commands write shards, whitening fits and phrase tables that later runs can use."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, to_sorted_rows, table
from tickertrail.llm.cli import main
from tickertrail.llm.collocations import (
    MiningConfig,
    mine_collocations,
    top_collocations,
)
from tickertrail.llm.shard_files import (
    find_damaged_files,
    publish_shards,
    read_manifest,
    read_shards,
)
from tickertrail.llm.sharding import shard_documents
from tickertrail.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    read_whitening,
    write_whitening,
)


def test_manifest_covers_every_slot_and_detects_corruption(spark, small_data, tmp_path):
    source_path = f"{small_data}/documents.parquet"
    output_dir = str(tmp_path)
    main(["shard", source_path, output_dir, "--shards", "3"])
    main(["verify", output_dir])
    assert_same_rows(
        read_shards(spark, output_dir).drop("shard", "slot"), pq.read_table(source_path)
    )

    manifest = read_manifest(spark, output_dir).orderBy("shard", "first_slot").collect()
    paths = [tmp_path / f"rows/shard={row.shard}/{row.file}" for row in manifest]
    assert sorted(paths) == sorted(tmp_path.glob("rows/*/*.parquet"))
    for row, path in zip(manifest, paths):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == list(range(row.first_slot, row.first_slot + row.n_rows))

    # Simulate corruption: edit a text, truncate a file, delete a file and add an unlisted file.
    arrow_table = pq.ParquetFile(paths[0]).read()
    texts = pa.array(["edited", *arrow_table["text"].to_pylist()[1:]])
    pq.write_table(
        arrow_table.set_column(arrow_table.column_names.index("text"), "text", texts),
        paths[0],
    )
    paths[1].write_bytes(paths[1].read_bytes()[:100])
    paths[2].unlink()
    shutil.copy(paths[3], paths[3].with_name("stray.parquet"))
    expected = [
        (*row[:2], fault) for row, fault in zip(manifest, ["altered", "lost", "lost"])
    ]
    unlisted_row = manifest[3].shard, "stray.parquet", "unlisted"
    assert_same_rows(find_damaged_files(spark, output_dir), [*expected, unlisted_row])
    with pytest.raises(SystemExit, match="altered: shard=0/"):
        main(["verify", output_dir])


@pytest.mark.parametrize("n_rows", [0, 6])
def test_publishes_edge_case_rows(spark, tmp_path, n_rows):
    schema = "doc_id BIGINT, text STRING, file STRING, row MAP<STRING, INT>"
    docs = table(spark, schema, [(None, None, "mine", [("a", 1)])] * n_rows)
    manifest_df = publish_shards(shard_documents(docs, 2), str(tmp_path))
    assert sum(row.n_rows for row in manifest_df.collect()) == n_rows
    assert_same_rows(read_shards(spark, str(tmp_path)).select(*docs.columns), docs)
    assert find_damaged_files(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("n_vectors", [0, 1, 40])
def test_whitening_fit_round_trips_exactly(spark, tmp_path, n_vectors):
    vectors = np.random.default_rng(0).normal(size=(n_vectors, 1, 5)).tolist()
    fit = fit_whitening(
        table(spark, "embedding ARRAY<DOUBLE>", vectors),
        3,
        QuantizationGrid(offset=2**60),
    )
    write_whitening(spark, fit, f"{tmp_path}/fit")
    assert all(map(np.array_equal, fit, read_whitening(spark, f"{tmp_path}/fit")))


def test_saved_fit_whitens_new_embeddings_into_same_space(spark, small_data, tmp_path):
    source_path = f"{small_data}/embeddings.parquet"
    subset_path = f"{tmp_path}/later.parquet"
    pq.write_table(pq.read_table(source_path).slice(0, 3), subset_path)
    main(["whiten", source_path, f"{tmp_path}/all", "--components", "4"])
    main(["whiten", subset_path, f"{tmp_path}/few", "--fit", f"{tmp_path}/all/fit"])
    all_vectors, subset_vectors = (
        dict(
            to_sorted_rows(
                pq.read_table(
                    tmp_path / name / "embeddings", columns=["vec_id", "whitened"]
                )
            )
        )
        for name in ("all", "few")
    )
    assert np.shape(list(subset_vectors.values())) == (3, 4)
    assert np.allclose(
        list(subset_vectors.values()),
        [all_vectors[vec_id] for vec_id in subset_vectors],
        rtol=0,
        atol=1e-12,
    )


def test_writes_collocations_and_phrase_counts(spark, small_data, tmp_path):
    source_path = f"{small_data}/documents.parquet"
    main(
        [
            "collocations",
            source_path,
            str(tmp_path),
            "--min-count",
            "5",
            "--per-lang",
            "10",
        ]
    )
    stored_df = spark.read.parquet(f"{tmp_path}/collocations")
    mined_df = mine_collocations(
        spark.read.parquet(source_path), MiningConfig(min_count=5)
    )
    assert_same_rows(stored_df, top_collocations(mined_df, 10))
    counts = set(to_sorted_rows(spark.read.parquet(f"{tmp_path}/phrase_counts")))
    assert set() < set(to_sorted_rows(stored_df.select("lang", "phrase", "a"))) < counts
