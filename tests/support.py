"""Helpers for building small test inputs and comparing results. All data is synthetic."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertrail import schemas
from tickertrail.sources import files


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


DEFAULT_FETCHED_AT = at("2021-04-01")


def post(
    post_id,
    created_at,
    symbols,
    account="author_a",
    text="",
    likes=0,
    fetched_at=DEFAULT_FETCHED_AT,
) -> dict:
    """Build a raw post. ``created_at`` is a datetime, or a string to use verbatim."""
    return {
        "id": post_id,
        "screen_name": account,
        "created_at": (
            f"{created_at:%a %b %d %H:%M:%S %z %Y}"
            if isinstance(created_at, datetime)
            else created_at
        ),
        "text": text,
        "retweet_count": 0,
        "favorite_count": likes,
        "entities": {"symbols": [{"text": symbol} for symbol in symbols]},
        "fetched_at": fetched_at,
    }


def make_candle(ticker, ts, *prices, fetched_at=DEFAULT_FETCHED_AT) -> dict:
    """Build a raw candle from open, close, high and low, or from one price used for all four."""
    price_fields = zip(("open", "close", "high", "low"), prices * 4)
    return {"ticker": ticker, "ts": ts, **dict(price_fields), "fetched_at": fetched_at}


def make_page(
    page_id,
    body,
    account="author_a",
    crawl_id=1,
    page_no=1,
    max_id=None,
    fetched_at=DEFAULT_FETCHED_AT,
):
    """Build a raw timeline page. ``body`` is a list of raw posts, or a string to use verbatim."""
    return {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "screen_name": account,
        "page_no": page_no,
        "max_id": max_id,
        "fetched_at": fetched_at,
        "body": json.dumps(body, default=str) if isinstance(body, list) else body,
    }


def make_response(response_id, ticker, body, fetched_at=DEFAULT_FETCHED_AT) -> dict:
    """Build a raw quote response. ``body`` is a list of raw candles, or bytes to use verbatim."""
    if isinstance(body, list):
        entries = [
            {**row, "datetime": int(row["ts"].timestamp() * 1000)} for row in body
        ]
        body = json.dumps({"candles": entries}, default=str).encode()
    return {
        "response_id": response_id,
        "ticker": ticker,
        "fetched_at": fetched_at,
        "body": body,
    }


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(schemas.INPUT_SCHEMAS[name]))
    )


def make_input_df(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from raw rows, using the schema of the input table ``name``."""
    return spark.createDataFrame(
        _to_arrow_table(name, rows), schemas.INPUT_SCHEMAS[name]
    )


def table(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def append_input_file(folder, name: str, rows: list[dict]) -> None:
    """Append one Parquet file to the input table ``name`` in the data directory."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), table_dir / f"{uuid4().hex}.parquet")


def write_dataset(folder, **inputs: list[dict]) -> str:
    """Write the input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in schemas.INPUT_SCHEMAS:
        append_input_file(folder, name, inputs.get(name, []))
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list to a deterministically sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} instead of {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def with_row_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``accumulator`` each time Spark computes one."""

    @udf("boolean")
    def count_row():
        accumulator.add(1)
        return True

    return df.where(count_row.asNondeterministic()())


@contextmanager
def unreadable(paths):
    """Temporarily overwrite the files with zeros so that reading any of them fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)


@contextmanager
def fail_after_writes(n_writes: int):
    """Simulate a crash of the enclosed job immediately after ``n_writes`` table writes."""
    original_write = files.keep_as
    completed_writes = []

    def write_then_fail(*args):
        completed_writes.append(original_write(*args))
        if len(completed_writes) == n_writes:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(files, "keep_as", write_then_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
    return a == b
