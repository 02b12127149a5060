"""Builders for small test inputs."""

import datetime
import uuid
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyrank.jobs.ingest import materialize_outlines
from tallyrank.operators.graph.pages import PageGraph, build_page_graph
from tallyrank.sources.tables import SCHEMAS

Links = Mapping[str, Sequence[str]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Covers a duplicate link, a missing page, a spelling variant, a self-link and pages without links.
SIX_ARTICLES = {
    "Alpha": ["Beta", "Beta", "Gamma Ray", "Nowhere"],
    "Beta": ["gammaray", "Alpha"],
    "Gamma Ray": ["Alpha", "Gamma Ray", "Delta"],
    "Delta": [],
    "Echo": ["Alpha"],
    "Foxtrot": [],
}


def timestamp_at_hour(hours: float) -> datetime.datetime:
    """Return the timestamp ``hours`` hours after 00:00 on Monday, 12 February 2024."""
    return datetime.datetime(2024, 2, 12) + datetime.timedelta(hours=hours)


def make_article_record(
    article_id: object, title: str, targets: Iterable[str] = (), body: str = ""
) -> str:
    links = "".join(f"<link><target>{target}</target></link>" for target in targets)
    return f"{article_id}\t{title}\t2024-01-01\t<article>{links}</article>\t{body}"


def make_redirect_record(article_id: int, title: str, target: str) -> str:
    return f"{article_id}\t{title}\t2024-01-01\t<redirect><target>{target}</target></redirect>"


def make_article_records(links: Links) -> list[str]:
    return [
        make_article_record(article_id, *article)
        for article_id, article in enumerate(links.items())
    ]


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of a declared table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "line string", [(line,) for line in lines])


def make_titles_df(spark: SparkSession, titles: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "title string", [(title,) for title in titles])


def make_dump_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "article_dump", enumerate(lines))


def make_graph(spark: SparkSession, links: Links) -> PageGraph:
    return build_page_graph(
        materialize_outlines(make_dump_df(spark, make_article_records(links)))
    )


def append_parquet_file(
    directory: Path, table_name: str, rows: Iterable[tuple]
) -> Path:
    """Write rows to a new Parquet file in ``directory`` using the table's declared schema."""
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)
    return path


def write_data_dir(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every declared table as two Parquet files. Tables not in ``tables`` are empty."""
    for name in SCHEMAS:
        for start in (0, 1):
            append_parquet_file(
                directory / f"{name}.parquet", name, tables.get(name, [])[start::2]
            )
    return str(directory)
