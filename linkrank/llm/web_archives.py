"""Web archives (WARC 1.1): writing pages as captures, and putting captures together again.

A capture is several records: the request, the response or a revisit of an equal one, and
metadata.  They may lie anywhere in an archive; WARC-Concurrent-To names what belongs together.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.cells import written
from linkrank.operators.joins import bounded_broadcast

#: Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 100
#: Records in an archive file, at most; files are read whole.
FILE_RECORDS = 30_000
#: Bytes of payload that a task hands on at a time.
BATCH_BYTES = 2**23
RECORD = "record_id string, type string, target_uri string, concurrent_to array<string>, refers_to string, payload_digest string, http string, payload binary"


def _record_id(kind: str, page_id: Column, url: Column, digest: Column) -> Column:
    """A name-based UUID: rows that are equal in all columns have equal ids."""
    name = F.md5(F.concat_ws("\n", F.lit(kind), F.coalesce(page_id.cast("string"), F.lit("null")), F.coalesce(url, F.lit("null")), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column, record_id: Column, block: Column, media: str, **headers: Column | None) -> Column:
    """One record as text, without the empty lines that end it; headers that are null are left out."""
    known = {"WARC-Type": kind, "WARC-Record-ID": record_id} | {k.replace("_", "-"): v for k, v in headers.items()}
    known |= {"Content-Type": F.lit(media), "Content-Length": F.octet_length(block).cast("string")}
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in known.items()]), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write every page as a capture to gzipped archive files in a new folder.

    ``pages`` has page_id, url and html (null: empty); other columns are ignored.  Of pages
    with equal html of at least ``REVISIT_BYTES`` bytes, the one with the smallest page_id
    (null first, then by url) is stored as response and the others as revisits of it.  Rows
    that repeat that page are responses too.  White space in a URL is written as %20.
    ``date`` is the time of the capture, by default now.
    """
    url = F.regexp_replace("url", r"\s", "%20")
    rows = pages.select("page_id", url.alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256)).withColumn("size", F.octet_length("html"))
    firsts = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
    firsts = firsts.agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    rows = rows.join(bounded_broadcast(written(firsts)), "digest", "left")

    own = {kind: _record_id(kind, F.col("page_id"), F.col("url"), F.col("digest")) for kind in ("request", "response", "metadata")}
    again = F.col("first").isNotNull() & ~F.struct("page_id", "url").eqNullSafe(F.col("first"))
    origin = F.when(again, _record_id("response", F.col("first.page_id"), F.col("first.url"), F.col("digest")))
    profile = F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    when = F.lit(date) if date else F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    host, place = (F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)([^#]*)", i), F.lit("")) for i in (1, 2))
    ask = F.concat(F.lit("GET "), F.when(place == "", "/").otherwise(place), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"), F.when(again, "").otherwise(F.col("html")))
    about = F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit(""))
    shared = {"WARC_Date": when, "WARC_Target_URI": F.col("url")}
    records = [
        _record(F.lit("request"), own["request"], ask, "application/http; msgtype=request", WARC_Concurrent_To=own["response"], **shared),
        _record(
            F.when(again, "revisit").otherwise("response"), own["response"], answer, "application/http; msgtype=response",
            WARC_Payload_Digest=F.concat(F.lit("sha256:"), F.col("digest")), WARC_Refers_To=origin, WARC_Profile=profile, **shared,
        ),
        _record(F.lit("metadata"), own["metadata"], about, "application/warc-fields", WARC_Concurrent_To=own["response"], **shared),
    ]
    files = rows.select(F.explode(F.array(*records))).write.option("maxRecordsPerFile", FILE_RECORDS)
    files.text(path, compression="gzip", lineSep="\r\n\r\n")


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers (names in lower case) and block of each record of an archive file, gzipped or not."""
    raw = io.BytesIO(content)
    with gzip.open(raw) if content[:2] == b"\x1f\x8b" else raw as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                if line.strip():
                    raise ValueError(f"no record begins with {line[:80]!r}")
                continue
            headers: dict[str, list[str]] = {}
            while line := file.readline().strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers.setdefault(name.strip().lower(), []).append(value.strip())
            size = int(headers["content-length"][0])
            block = file.read(size)
            if len(block) < size:
                raise ValueError("the archive ends inside a record")
            yield headers, block


def read_records(spark: SparkSession, path: str, types: tuple[str, ...], bodies: tuple[str, ...] | None = None) -> DataFrame:
    """The records of some types in all archive files of a folder.

    For HTTP messages, ``http`` is the head and ``payload`` the rest.  Only the types in
    ``bodies`` (by default all) come with their payload.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for headers, block in parse_archive(content):
                    kind, one = headers["warc-type"][0], lambda name: headers.get(name, [None])[0]
                    if kind not in types:
                        continue
                    head, payload = None, block
                    if (one("content-type") or "").startswith("application/http"):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        head = head.decode("utf-8", "replace")
                    payload = payload if bodies is None or kind in bodies else None
                    rows.append((one("warc-record-id"), kind, one("warc-target-uri"), headers.get("warc-concurrent-to", []), one("warc-refers-to"), one("warc-payload-digest"), head, payload))
                    held += len(payload or b"") + 1000
                    if held > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(apply, RECORD)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture: the columns of its response or revisit, ``requests`` and ``metadata``.

    Records belong together if one names the other in WARC-Concurrent-To, in either
    direction, or if metadata names the request of a response.  Copies of a record count
    once within a capture; a response that occurs twice gives two rows.  Requests and
    metadata without a response give none.
    """
    notes, answers = ("request", "metadata"), ("response", "revisit")
    heads = written(read_records(spark, path, notes + answers, bodies=notes))
    named = heads.select("record_id", F.explode("concurrent_to").alias("other"))
    pairs = named.union(named.select("other", "record_id")).distinct()
    found = heads.where(F.col("type").isin(*answers)).select(F.col("record_id").alias("other")).distinct()
    near = pairs.join(found, "other").select("record_id", F.col("other").alias("capture"))
    far = pairs.join(near.select(F.col("record_id").alias("other"), "capture"), "other").select("record_id", "capture")
    linked = heads.where(F.col("type").isin(*notes)).join(near.union(far).distinct(), "record_id")
    note = F.struct("record_id", "http", "payload")
    linked = linked.groupBy("capture").agg(
        F.collect_set(F.when(F.col("type") == "request", note)).alias("requests"), F.collect_set(F.when(F.col("type") == "metadata", note)).alias("metadata")
    )
    rows = read_records(spark, path, answers).drop("concurrent_to")
    return rows.join(linked.withColumnRenamed("capture", "record_id"), "record_id", "left")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """What archives from :func:`write_archives` hold of each page.

    Returns page_id, url, record_type, payload_bytes and payload_digest (SHA-256; for a
    revisit, those of the page it stands for) and refers_to, the page_id of a revisit's response.
    """
    captures = read_captures(spark, path)
    stored = F.col("type") == "response"
    size = F.regexp_extract("http", r"(?i)\r\nContent-Length: *([0-9]+)", 1).try_cast("bigint")
    page = F.regexp_extract(F.get("metadata", F.lit(0))["payload"].cast("string"), r"page-id: (-?[0-9]+)", 1)
    rows = written(captures.select(
        "record_id", "refers_to", page.try_cast("bigint").alias("page_id"), F.col("target_uri").alias("url"), F.col("type").alias("record_type"),
        F.when(stored, F.octet_length("payload").cast("bigint")).otherwise(size).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
    ))
    origins = rows.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("origin")).distinct()
    rows = rows.join(origins, "refers_to", "left")
    return rows.select("page_id", "url", "payload_bytes", "payload_digest", "record_type", F.col("origin").alias("refers_to"))
