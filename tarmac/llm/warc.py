"""Web pages as WARC archives in which equal payloads are stored once.

Only headers meet by payload digest: the smallest record id of each digest is the original, the others revisit it.
The archives then hold the original's payload, and a short revisit record for every other page.

Spark's text writer and reader carry the archives, so they may lie in any store that Spark reaches. Each file is
one gzip stream; a tool that seeks to single records wants the records recompressed one by one.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.workspace import scratch_dir

BREAK = "\r\n"
VERSION = "WARC/1."  # what every record begins with; its last digit is left to the record
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers write it."""
    digits = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _headers(fields: dict[str, Column]) -> Column:
    """Header lines; one without a value is left out, and line breaks inside a value are escaped."""
    lines = []
    for name, value in fields.items():
        plain = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        lines.append(F.concat(F.lit(f"{name}: "), plain, F.lit(BREAK)))
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """The records that revisit another: ``record_id``, ``digest``, and the original's id and URL.

    ``headers`` has ``record_id``, ``digest`` and ``url``. A digest's original is its smallest record id.
    """
    originals = (
        headers.groupBy("digest")
        .agg(F.min(F.struct("record_id", "url")).alias("original"), F.max("record_id").alias("last"))
        .where("original.record_id < last")
        .select("digest", F.col("original.record_id").alias("refers_to"), F.col("original.url").alias("refers_url"))
    )
    found = headers.select("record_id", "digest").join(originals, "digest").where("record_id > refers_to")
    return found.dropDuplicates(["record_id", "digest"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes one record per row of ``pages`` (``record_id``, ``url``, ``payload``; other columns are ignored) to ``path``.

    A missing payload is empty. Rows without an id are responses and nobody's original. Rows that repeat both the id and
    the payload of an original are responses too.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    records = pages.select("record_id", "url", payload.alias("payload"), payload_digest(payload).alias("digest"))
    resolved = scratch_dir(spark, "revisits")
    resolve_revisits(records.where("record_id is not null").select("record_id", "url", "digest")).write.parquet(resolved)
    # Read from files, so that Spark knows the true size when it chooses the join.
    records = records.join(spark.read.parquet(resolved), ["record_id", "digest"], "left")

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(BREAK * 2),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    named = F.coalesce(F.concat(F.lit(f"<{ID}"), F.col("record_id").cast("string"), F.lit(">")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))
    fields = {
        "WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        "WARC-Record-ID": named,
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(revisit, F.lit(PROFILE)),
        "WARC-Refers-To": F.concat(F.lit(f"<{ID}"), F.col("refers_to").cast("string"), F.lit(">")),
        "WARC-Refers-To-Target-URI": F.col("refers_url"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    record = F.concat(F.lit(f"{VERSION}1{BREAK}"), _headers(fields), F.lit(BREAK), F.col("block"))
    (
        records.withColumn("block", block)
        .select(record.alias("value"))
        .write.option("lineSep", BREAK * 2)
        .option("compression", "gzip")
        .text(path)
    )


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[bytes, bytes]]]:
    """Headers and block of every record, one list per batch.

    Files come cut wherever ``VERSION`` stands. A page may hold this text as well, so pieces are put
    together until they are as long as the record's headers say.
    """
    pieces: list[bytes] = []
    head, length, needed = b"", 0, None
    for batch in batches:
        done = []
        for piece in batch["value"]:
            if not pieces and not piece:
                continue  # before a file's first record
            pieces.append(piece)
            length += len(piece) + (len(VERSION) if len(pieces) > 1 else 0)
            if needed is None:
                joined = VERSION.encode().join(pieces)
                pieces, end = [joined], joined.find(b"\r\n\r\n")
                if end < 0:
                    continue
                head = joined[:end]
                needed = end + 4 + int(re.search(rb"(?im)^content-length:\s*(\d+)", head)[1])
            if length >= needed:
                record = VERSION.encode().join(pieces)
                done.append((head, record[len(head) + 4 : needed]))
                pieces, length, needed = [], 0, None
        yield done
    if pieces:
        raise ValueError("an archive ends in the middle of a record")


def _field(head: bytes, name: bytes) -> str | None:
    found = re.search(rb"(?im)^" + name + rb":[ \t]*(.*?)[ \t]*\r?$", head)
    return found[1].decode("utf-8", "replace") if found else None


def _parse(head: bytes, block: bytes, payloads: bool) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = _field(head, b"WARC-Type")
    if kind == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size, digest = int(_field(http, b"Content-Length") or 0), (_field(head, b"WARC-Payload-Digest") or "").removeprefix("sha1:")
    ids = [(_field(head, name) or "").strip("<>") for name in (b"WARC-Record-ID", b"WARC-Refers-To")]
    own, original = [i.removeprefix(ID) if i.startswith(ID) else None for i in ids]
    return own, kind, _field(head, b"WARC-Target-URI"), size, digest, original, payload if payloads and kind == "response" else None


RECORD = "record_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the gzip archives under ``path``, each file read from start to end by one task.

    A response's size and digest are those of the payload read; a revisit record tells its original's. ``payload`` is
    NULL for revisit records, and for all without ``payloads``. A file cut off within a record is an error.
    """
    names = RECORD.replace(" string", "").replace(" long", "").replace(" binary", "").split(", ")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for records in _split(batches):
            yield pd.DataFrame([_parse(*r, payloads) for r in records], columns=names)

    lines = spark.read.option("lineSep", VERSION).option("pathGlobFilter", "*.gz").text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInPandas(parse, RECORD)


def run_page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``pages`` table written as archives and read back: how each page is stored."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    path = scratch_dir(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload")), path)
    return read_archives(spark, path, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
