"""Archive web pages with payload deduplication, and list the pages in an archive."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.llm.lookups import materialize_lookup
from hourmart.llm.warc.source import read_warc, write_warc
from hourmart.operators.joins import join_summary
from hourmart.storage.scratch import materialize

# Below this size, storing a duplicate payload is cheaper than referencing the original.
MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    **options,
) -> None:
    """Append a record for each row of `pages` (`page_id`, `url`, `html`) to the archives in `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response record and the others become revisit records that refer to it. The payload is the
    html in UTF-8, or empty if null. A null url becomes about:blank, a null id sorts first, and
    duplicate rows produce duplicate records. Other columns are ignored; `options` are passed to
    `write_warc`.

    Duplicates are detected by digest alone, so identical payloads are never shuffled to one task.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(payload, 256)
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        digest.alias("digest"),
    ).withColumn("record_id", _record_id())
    candidates = captures.filter(F.col("payload_bytes") >= min_revisit_bytes)
    candidates = materialize(candidates.select("page_id", "digest", "record_id"))
    originals = candidates.groupBy("digest").agg(
        F.min(F.struct("page_id", "record_id"))["record_id"].alias("refers_to")
    )
    revisits = join_summary(candidates, originals, ["digest"]).filter(
        "record_id != refers_to"
    )
    lookup = materialize_lookup(revisits.select("record_id", "refers_to").distinct())
    utc_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_warc(
        _to_warc_records(captures.join(lookup, "record_id", "left"), utc_time),
        path,
        **options,
    )


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record written by `archive_pages`.

    `payload_bytes` and the SHA-256 `payload_digest` are computed from the stored payload. A revisit
    takes them from the original response, whose page id is in `refers_to`.
    """
    page_id = F.col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id")

    def read_records(record_type: str, *columns: str) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        return read_warc(
            spark, path, "record_type", "headers", *columns, where=type_filter
        )

    responses = materialize(
        read_records("response", "record_id", "payload").select(
            page_id,
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    revisits = read_records("revisit", "refers_to").select(
        page_id, "record_type", F.col("refers_to").alias("record_id")
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = join_summary(revisits, originals, ["record_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same ids."""
    name_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _to_warc_records(captures: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.col("refers_to").isNotNull()
    return captures.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "refers_to",
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.create_map(
            F.lit(PAGE_ID_FIELD),
            F.col("page_id").cast("string"),
            F.lit("WARC-Profile"),
            F.when(is_revisit, REVISIT_PROFILE),
        ).alias("headers"),
        F.format_string(HTTP_HEADER_TEMPLATE, "payload_bytes").alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
