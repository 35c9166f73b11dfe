"""Write web pages to WARC archives with large payloads deduplicated, and audit those archives."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    when,
)

from tallymill.llm.corpus import read_corpus
from tallymill.llm.warc_source import read_warc, write_warc
from tallymill.operators.joins import join_lookup, salted_join
from tallymill.plans.lineage import store
from tallymill.storage.folders import make_folder, new_scratch_path

MIN_REVISIT_BYTES = 1000

# Values defined by the WARC standard for HTTP response records and identical-payload revisit records.
_RESPONSE_TYPE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Append one record per (``page_id``, ``url``, ``html``) row to the archives in ``folder``.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest id is written as
    a response and the others as revisits that refer to it. Null ids sort first. Null html is treated as empty,
    a null url becomes ``about:blank``, and other columns are ignored. Duplicate rows produce duplicate records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    page_id = col("page_id").cast("bigint").alias("page_id")
    hashed_pages = pages.select(
        page_id, "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    by_digest = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = (
        by_digest.agg(F.max("page_id").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )

    is_revisit = isnotnull("original") & ~col("original").eqNullSafe(col("page_id"))
    records = join_lookup(hashed_pages, originals, ["digest"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        "page_id",
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        lit(_RESPONSE_TYPE).alias("content_type"),
        concat(lit(_HTTP_HEADERS), length("payload").cast("string")).alias(
            "http_headers"
        ),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    make_folder(pages.sparkSession, folder)
    write_warc(records, folder)


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived page's record type, with its payload size and digest computed from the stored bytes.

    A revisit takes ``payload_bytes`` and ``payload_digest`` (SHA-1) from its response, and ``refers_to`` is that
    response's page id; all three are null if the response is missing. Only the headers of revisits are read.
    """

    def read_records(record_type: str, extra_schema: str) -> DataFrame:
        type_filter = col("record_type") == record_type
        return read_warc(
            spark,
            folder,
            f"page_id bigint, record_type string, {extra_schema}",
            type_filter,
        )

    stats = [
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    ]
    with_payloads = read_records("response", "record_id string, payload binary")
    responses = store(
        with_payloads.select("page_id", *stats, "record_type", "record_id")
    )
    revisits = store(
        read_records("revisit", "refers_to string").withColumnRenamed(
            "refers_to", "record_id"
        )
    )

    originals = (
        responses.frame.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = salted_join(revisits.frame, originals, ["record_id"], "left")
    return responses.frame.unionByName(resolved, allowMissingColumns=True).drop(
        "record_id"
    )


def page_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, then read the archives back to report what is stored for each page."""
    folder = new_scratch_path(spark, "archives")
    archive_pages(read_corpus(spark, data_dir, "pages"), folder)
    return read_archived_pages(spark, folder)


def run_archive_pages(spark: SparkSession, pages: str, archive_folder: str) -> None:
    """Append a Parquet table of pages to a folder of WARC files."""
    archive_pages(spark.read.parquet(pages), archive_folder)


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from the page id and digest, so that a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(" ", col(page_id_col).cast("string"), "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
