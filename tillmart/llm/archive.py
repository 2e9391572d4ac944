"""A content-addressed web archive that deduplicates payloads and reconstructs records with a join.

An archive is a new folder with two Parquet tables and a manifest, which is written last:

- ``payloads`` stores the bytes keyed by their SHA-256 ``digest``. Duplicates are compared byte by byte on write, and
  the digest is verified on read. The table is bucketed by digest, so payloads are shuffled once on write and reads
  shuffle only the headers.
- ``heads`` stores each record's exact header bytes (``head``), its payload ``digest``, and a ``holds_payload`` flag
  indicating whether the record contains the payload or only references it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    nullif,
    octet_length,
    raise_error,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from tillmart.frames import get_shuffle_partitions
from tillmart.llm.documents import utf8
from tillmart.llm.warc import (
    IDENTICAL_PAYLOAD_PROFILE,
    RECORD_END,
    RESPONSE,
    REVISIT,
    base32_sha1,
    build_html_record_head,
)
from tillmart.operators.joins import HotKeys, lookup_join
from tillmart.scratch import materialize
from tillmart.sources.files import (
    create_text_atomically,
    list_folder,
    escape_glob_path,
    read_text,
)

PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

_MANIFEST = "manifest.json"
_LOCATION_COLUMNS = {"file": "string", "position": "bigint"}


def archive_pages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a new archive with one record per page, using the UTF-8 encoded ``html`` as the payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ID becomes a
    response record and the rest become revisit records. Smaller payloads always produce response records, but are
    still deduplicated in storage. Page IDs are written to ``PAGE_ID_FIELD`` and ``REFERS_TO_PAGE_FIELD``.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and line breaks in URLs are
    percent-encoded. Null IDs rank lowest. Duplicate rows each get a record, with ties broken so that exactly one is
    the response. Other columns are ignored, and empty input produces an empty archive.
    """
    payloads_df = pages_df.select("page_id", "url", utf8("html").alias("payload"))
    page = struct("page_id", "url", expr("uuid()").alias("record_id"))
    metadata_df = payloads_df.select(
        page.alias("page"),
        _payload_digest().alias("digest"),
        base32_sha1("payload").alias("sha1"),
        octet_length("payload").alias("payload_bytes"),
    )
    metadata_df = materialize(metadata_df, "page-facts")
    responses_df = (
        metadata_df.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("response"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    referenced_page = when(
        col("response.record_id") != col("page.record_id"), col("response")
    )
    holds_payload = referenced_page.isNull()
    header_fields = _build_header_fields(
        col("page"), referenced_page, captured_at or datetime.now(timezone.utc)
    )
    headers_df = lookup_join(metadata_df, responses_df, "digest", "left").select(
        build_html_record_head(
            header_fields, col("payload_bytes"), holds_payload
        ).alias("head"),
        "digest",
        holds_payload.alias("holds_payload"),
        *[
            lit(None).cast(data_type).alias(name)
            for name, data_type in _LOCATION_COLUMNS.items()
        ],
    )
    _write_archive(headers_df, payloads_df, folder)


def archive_records(records_df: DataFrame, folder: str) -> None:
    """Write records from ``warc.read_warc_files`` to a new archive. Records round-trip byte for byte."""
    records_df = records_df.select(
        *_LOCATION_COLUMNS, "head", coalesce("payload", lit(b"")).alias("payload")
    )
    headers_df = records_df.select(
        "head",
        _payload_digest().alias("digest"),
        lit(True).alias("holds_payload"),
        *_LOCATION_COLUMNS,
    )
    _write_archive(headers_df, records_df, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reconstructed ``record`` with its ``head``, ``payload``, and source ``file`` and ``position``.

    For revisit records written by ``archive_pages``, ``payload`` is the referenced payload, which ``record`` omits.
    Reading a payload that is missing or doesn't match its digest raises an error.
    """
    num_buckets = json.loads(read_text(spark, f"{folder}/{_MANIFEST}"))["buckets"]
    headers_df = spark.read.parquet(escape_glob_path(f"{folder}/heads"))
    valid_payload = when(_payload_digest() == col("digest"), col("payload"))
    payloads_df = _read_payloads(spark, folder, num_buckets).select(
        "digest", valid_payload.alias("payload")
    )

    hot_keys = HotKeys(headers_df, "digest")
    if (salt_count := hot_keys.ways("digest")) is None:
        joined_df = headers_df.join(payloads_df, "digest", "left")
    else:
        # Salting every header would defeat the bucketing, so only the payloads of hot keys are replicated.
        skewed_df = lookup_join(
            headers_df.filter(salt_count > 1),
            payloads_df.filter(salt_count > 1),
            "digest",
            "left",
            hot_keys,
        )
        joined_df = (
            headers_df.filter(salt_count == 1)
            .join(payloads_df, "digest", "left")
            .unionByName(skewed_df)
        )

    verified_df = joined_df.withColumn(
        "payload",
        coalesce("payload", _raise_digest_error("missing or damaged payload ")),
    )
    body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
    record = concat("head", body, lit(RECORD_END.encode()))
    return verified_df.select(
        record.alias("record"), "head", "payload", *_LOCATION_COLUMNS
    )


def _build_header_fields(
    page: Column, referenced_page: Column, captured_at: datetime
) -> dict[str, Column]:
    """Build a page's WARC header fields. The record is a revisit of ``referenced_page``, or a response if it is null."""

    def record_urn(page_struct: Column) -> Column:
        return concat(lit("<urn:uuid:"), page_struct["record_id"], lit(">"))

    def target_uri(page_struct: Column) -> Column:
        return coalesce(nullif(page_struct["url"], lit("")), lit("about:blank"))

    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    is_revisit = referenced_page.isNotNull()
    return {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": record_urn(page),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": target_uri(page),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": record_urn(referenced_page),
        "WARC-Refers-To-Target-URI": when(is_revisit, target_uri(referenced_page)),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_ID_FIELD: page["page_id"],
        REFERS_TO_PAGE_FIELD: referenced_page["page_id"],
    }


def _write_archive(headers_df: DataFrame, payloads_df: DataFrame, folder: str) -> None:
    spark = headers_df.sparkSession
    num_buckets = get_shuffle_partitions(headers_df)
    if list_folder(spark, folder):
        raise FileExistsError(f"an archive needs a new or empty folder: {folder}")
    unique_payload = when(size("versions") == 1, col("versions")[0]).otherwise(
        _raise_digest_error("payloads differ under ")
    )
    # The aggregation's partitioning matches the bucketing, so each task writes whole buckets without another shuffle.
    deduplicated_df = (
        payloads_df.groupBy(_payload_digest().alias("digest"))
        .agg(collect_set("payload").alias("versions"))
        .select("digest", unique_payload.alias("payload"))
    )
    with _temporary_table(spark) as table_name:
        writer = deduplicated_df.write.format("parquet").bucketBy(num_buckets, "digest")
        writer.options(path=f"{folder}/payloads", compression="zstd").saveAsTable(
            table_name
        )
    headers_df.write.parquet(f"{folder}/heads", compression="zstd")
    create_text_atomically(
        spark, f"{folder}/{_MANIFEST}", json.dumps({"buckets": num_buckets})
    )


def _read_payloads(spark: SparkSession, folder: str, num_buckets: int) -> DataFrame:
    location = f"{folder}/payloads".replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} (digest binary, payload binary) USING parquet "
            f"CLUSTERED BY (digest) INTO {int(num_buckets)} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since bucketing needs the catalog. Dropping the table keeps its files."""
    table_name = f"tillmart_archive_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _payload_digest() -> Column:
    return unhex(sha2("payload", 256))


def _raise_digest_error(reason: str) -> Column:
    return raise_error(concat(lit(reason), F.hex("digest")))
