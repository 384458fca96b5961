"""Tests for the corpus pipeline on known defects and edge cases. All documents are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import edited, random_words, random_sentence
from tests.support import to_sorted_rows, table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_ITEM_WORDS = random_words("item", 30)
BODIES = [random_sentence(seed, 120) for seed in range(8)]
TEXTS = {
    **{doc_id: f"{body}\nPosted on day {doc_id}" for doc_id, body in enumerate(BODIES)},
    10: None,
    11: "",
    12: random_sentence("loud", 90).upper(),
    20: BODIES[3],
    21: f"{BODIES[4]} and a tail",
    **dict.fromkeys(range(30, 36), random_sentence("much copied", 70)),
    40: " ".join(
        [random_sentence("leak", 60), *edited(BENCHMARK_ITEM_WORDS, 3, seed=0)]
    ),
    45: f"{random_sentence('much copied', 70)}\n{random_sentence('remnant', 20)}",
    50: random_sentence("very long", 60_000),
}


def write_data_dir(spark, data_dir, rows) -> str:
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    docs = docs.withColumns(
        {name: lit("mine") for name in ("row", "n_lines", "failures")}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    items = table(
        spark, "item_id BIGINT, text STRING", [(0, " ".join(BENCHMARK_ITEM_WORDS))]
    )
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rows = [
        (n, text, None, ["a", None][n % 2], len(text or ""))
        for n, text in TEXTS.items()
    ]
    return write_data_dir(spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[1]])


def test_each_stage_removes_only_expected_documents(spark, planted, tmp_path):
    original = docs = spark.read.parquet(f"{planted}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.collect()}
        stage(spark, docs, planted).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == original.dtypes
        removed_ids[name] = sorted(input_ids - {row.doc_id for row in docs.collect()})
    assert removed_ids == {
        "quality_rules": [10, 11, 12],
        "line_dedup": [31, 32, 33, 34, 35, 45],
        "near_duplicates": [20, 21],
        "decontamination": [40],
    }
    expected_row = (1, BODIES[1], None, None, len(BODIES[1]), *["mine"] * 3)
    assert docs.filter("doc_id = 1").collect() == [expected_row] * 2


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [1, 1, 2, 3, None]),
        ("line_dedup", [1, 1, 2, 3, 4, 5, None]),
        ("near_duplicates", [1, 1, 3, 4, 5, None]),
        ("decontamination", [1, 1, 2, 4, 5, None]),
        ("source_mixing", [1, 1, 2, 3, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, planted, name, kept):
    long_text = " ".join([TEXTS[50], *BENCHMARK_ITEM_WORDS])
    texts = [
        (1, BODIES[0]),
        (1, BODIES[0]),
        (2, BODIES[0]),
        (3, long_text),
        (4, None),
        (5, ""),
    ]
    texts += [(None, BODIES[0])]
    docs = table(spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in texts])
    docs = docs.withColumns(
        {column: lit("mine") for column in ("row", "matches", "copy")}
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, planted)
    assert result.columns == docs.columns
    expected_copy = 0 if name == "source_mixing" else "mine"
    actual = to_sorted_rows(result.select("doc_id", "row", "matches", "copy"))
    assert actual == to_sorted_rows(
        [(doc_id, "mine", "mine", expected_copy) for doc_id in kept]
    )
    assert stage(spark, docs.limit(0), planted).collect() == []


def test_cli_writes_ledger_and_reports_ablation(
    spark, planted, tmp_path, configure, capsys
):
    configure({"spark.sql.session.timeZone": "UTC"})
    corpus_pipeline.main(
        ["mix", planted, f"{tmp_path}/mix", "--ledger", f"{tmp_path}/ledger"]
    )
    ledger = spark.read.parquet(f"{tmp_path}/ledger")
    assert "text" not in ledger.columns and ledger.count() == len(TEXTS) + 1
    mix = spark.read.parquet(f"{tmp_path}/mix").collect()
    assert min(len(row.text.split()) for row in mix) >= 50

    corpus_pipeline.main(["ablate", f"{tmp_path}/ledger"])
    assert "|shouting|1|1|90|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize("line_words", [(24, 25, 10), (5, 25, 5)])
def test_decontaminates_after_inner_benchmark_lines_are_stripped(
    spark, tmp_path, line_words
):
    item = "\n".join(
        random_sentence(f"line {n}", n_words) for n, n_words in enumerate(line_words)
    )
    items = table(spark, "item_id BIGINT, text STRING", [(0, item), (1, None)])
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [
        f"{BODIES[n]} {item} {random_sentence(f'after {n}', 80)}" for n in range(6)
    ] + [BODIES[6]]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, None, "a", 0) for n, text in enumerate(texts)],
    )

    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs, str(tmp_path))
    assert sum(item in row.text for row in stripped_df.collect()) == 1
    decontaminated_df = corpus_pipeline.decontaminate(spark, stripped_df, str(tmp_path))
    assert [row.doc_id for row in decontaminated_df.collect()] == [6]


def test_full_run_upsamples_underrepresented_source(spark, planted):
    mix = (
        corpus_pipeline.run(spark, planted)
        .filter("source IS NULL")
        .select("doc_id", "copy")
    )
    expected = [(doc_id, copy) for doc_id in (1, 1, 3, 5, 7) for copy in range(3)]
    assert sorted(mix.collect()) == sorted(expected)


def test_empty_input_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()
