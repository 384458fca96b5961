"""Queries that run the operators on a data directory and return one summary row per document.

Where a result can be expressed in SQL, ``<NAME>_SQL`` next to the query is a DuckDB reference
implementation for the columns it selects. The tests compare the query's output against it.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
)

from tickertrail.llm import quality
from tickertrail.llm.collocations import mine_collocations, top_collocations
from tickertrail.llm.decontamination import benchmark_matches, is_contaminated
from tickertrail.llm.jaccard_join import near_duplicate_components
from tickertrail.llm.license_signatures import SIGNATURES
from tickertrail.llm.licenses import scan_licenses
from tickertrail.llm.line_templates import remove_template_lines
from tickertrail.llm.mixing import round_robin_weights, plan_mix
from tickertrail.llm.personal_data import find_personal_data
from tickertrail.llm.repeated_passages import remove_repeated_passages
from tickertrail.llm.sharding import shard_stored_documents
from tickertrail.llm.whitening import QuantizationGrid, fit_whitening, whiten
from tickertrail.sources.inputs import get_input_path

SOURCE_WEIGHTS = (1, 2, 3)
# Matches on shorter items, such as "Yes", are reported but do not flag a document as contaminated.
MIN_BENCHMARK_ITEM_WORDS = 3
N_SHARDS = 16
N_COMPONENTS = 16
EMBEDDING_GRID = QuantizationGrid(steps=64, offset=1_000_000)
COLLOCATIONS_PER_LANG = 2_000
# License phrases and PII types that the summaries count separately from any other detections.
BASE_LICENSE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
BASE_PII_TYPES = ("email", "ip", "card", "phone")

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply `limit_arrow_batch_size` to the session and read table ``name`` from ``data_dir``."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(get_input_path(data_dir, name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets it."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _MAX_ARROW_BATCH_BYTES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the current policy."""
    return quality.compute_quality_metrics(_read_texts(spark, data_dir)).select(
        "doc_id",
        *quality.METRIC_COLUMNS[:5],
        (~quality.passes(quality.BASE_POLICY)).alias("base_failed"),
        quality.passes(quality.CURRENT_POLICY).alias("kept"),
        "failures",
        *quality.METRIC_COLUMNS[5:],
    )


QUALITY_VERDICTS_SQL = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
    ), windows AS (
        SELECT doc_id, place,
            word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
        FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + shift) AS n
        FROM repeated, range(3) AS shifts(shift) GROUP BY ALL
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
"""


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose templates recur across documents."""
    cleaned_df = remove_template_lines(_read_texts(spark, data_dir))
    n_dropped = size("dropped_lines").cast("bigint").alias("n_dropped")
    return cleaned_df.select("doc_id", "n_lines", n_dropped, "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum distance."""
    matches_df = benchmark_matches(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        is_contaminated(MIN_BENCHMARK_ITEM_WORDS).alias("contaminated"),
        size("matches").cast("bigint").alias("n_matches"),
        array_min("matches.distance").alias("min_distance"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document with round-robin source weights of 1, 2 and 3."""
    plan_df = plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents and hash the remainder."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and base phrase positions, even within longer phrases."""
    patterns = [signature.pattern for signature in SIGNATURES]
    base_rule_ids = [patterns.index(phrase) for phrase in BASE_LICENSE_PHRASES]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["start_word"]).alias("first_word"),
        array_max(base_detections["start_word"]).alias("last_word"),
        _join_distinct_labels(base_detections["label"]).alias("base_labels"),
        _join_distinct_labels(concat(base_detections["label"], "labels")).alias(
            "labels"
        ),
        "score",
    )


LICENSE_LABELS_SQL = rf"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
    ), found AS (
        SELECT doc_id, place, label FROM (
            SELECT doc_id, place, string_agg(word, ' ') OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
            ) || ' ' AS ahead
            FROM placed
        ) JOIN (
            VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
                ('cc by nc ', 'cc-by-nc')
        ) AS phrases(phrase, label) ON starts_with(ahead, phrase)
    )
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
        max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN found USING (doc_id) GROUP BY ALL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_components(_read_texts(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the base PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(pii_type)).cast("bigint").alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ],
        sha2(serialize_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum after a uniform shuffle."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shard_stored_documents(
        read_table(spark, data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top principal components, scaled to unit variance."""
    embeddings_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    whitening = fit_whitening(embeddings_df, N_COMPONENTS, EMBEDDING_GRID)
    exploded_df = whiten(embeddings_df, whitening).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    explained_variance = lit(whitening.explained.tolist()).cast("array<double>")
    return exploded_df.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(whitening.n).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        explained_variance[col("pos")].alias("explained"),
        lit(whitening.identity_error).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top collocations of 2 to 5 words that occur at least 100 times."""
    collocations_df = mine_collocations(read_table(spark, data_dir, "documents"))
    return top_collocations(collocations_df, COLLOCATIONS_PER_LANG)


PHRASE_COLLOCATIONS_SQL = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    ), split AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
    ), counts AS (
        SELECT lang, words[place + 1 : place + size] AS gram, count(*) AS f
        FROM (SELECT *, unnest(range(len(words))) AS place FROM split), range(1, 6) AS sizes(size)
        WHERE place + size <= len(words) GROUP BY ALL HAVING f >= 100
    ), fragments AS (
        SELECT lang, gram[low:high] AS gram, max(f) AS held
        FROM counts, range(1, 6) AS lows(low), range(1, 6) AS highs(high)
        WHERE low < high AND high <= len(counts.gram) AND high - low + 1 < len(counts.gram)
        GROUP BY ALL
    ), scored AS (
        SELECT whole.lang, array_to_string(whole.gram, ' ') AS phrase, whole.f AS a, head.f AS l,
            tail.f AS r, n, (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score, cut
        FROM (SELECT *, unnest(range(1, len(gram))) AS cut FROM counts) whole
        JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang) USING (lang)
        JOIN counts head ON head.lang = whole.lang AND head.gram = whole.gram[:cut]
        JOIN counts tail ON tail.lang = whole.lang AND tail.gram = whole.gram[cut + 1:]
        ANTI JOIN fragments part
            ON part.lang = whole.lang AND part.gram = whole.gram AND held >= whole.f
        QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.gram ORDER BY score, cut) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        * EXCLUDE (lang)
    FROM scored QUALIFY rank <= {COLLOCATIONS_PER_LANG}
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
