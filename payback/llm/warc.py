"""Write captures to WARC archives, and assemble captures from the records of archives.

A capture is up to three records: the request, the response and metadata. The
request and the metadata name the response they are concurrent to. A
response whose payload an earlier one already holds is written as a revisit, which
has the headers only. Spark's text writer puts out the records, since
each ends in the same four bytes.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE, RECORD_END = "\r\n", "\r\n\r\n"
#: Payloads below this size are always written out.
MIN_REVISIT_BYTES = 100
#: Expected size of an archive before compression. One task reads an archive as a whole.
ARCHIVE_BYTES = 64 << 20
#: About the size of a capture's headers, request and metadata.
_HEADER_BYTES = 1500
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = (
    "type string, record_id string, concurrent_to string, refers_to string, url string, head string, "
    "payload string, payload_bytes bigint, payload_digest string"
)


def first_with_payload(captures: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``capture_id``, ``digest`` and ``first`` (the smallest id with an equal payload) of captures that repeat a payload."""
    light = captures.where(F.octet_length("payload") >= min_bytes).select("capture_id", F.sha2("payload", 256).alias("digest"))
    firsts = light.groupBy("digest").agg(F.min("capture_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return light.join(firsts, "digest").where("capture_id > first").select("capture_id", "digest", "first").distinct()


def _record(kind: Column | str, record_id: Column, url: Column, fields: dict[str, Column], block: Column) -> Column:
    """A record as text, dated with the time of writing. Fields that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": now, "WARC-Target-URI": url, **fields}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines, length), F.lit(RECORD_END), block)


def _id(kind: str, capture: str) -> Column:
    return F.concat(F.lit(f"<urn:capture:{kind}:"), F.col(capture).cast("string"), F.lit(">"))


def write_archives(captures: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write every capture to gzipped archives in ``folder``, which must not exist yet.

    ``captures`` has ``capture_id`` (sorts, and names the capture), ``url``, ``payload`` (text; null is empty), ``request`` (its
    HTTP head) and ``metadata`` (lines of ``name: value``); the last two may be null. Captures that share an id become records
    that share one, of which :func:`assemble_captures` keeps one.
    """
    n, size = captures.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("payload").cast("long")), F.lit(0))).first()
    captures = captures.select("capture_id", "url", "payload", "request", "metadata")
    captures = captures.withColumn("payload", F.coalesce("payload", F.lit(""))).withColumn("digest", F.sha2("payload", 256))
    known = captures.join(first_with_payload(captures, min_bytes).hint("merge"), ["capture_id", "digest"], "left")
    revisit, url = F.col("first").isNotNull(), F.regexp_replace("url", r"[\x00-\x20]", "%20")
    head = F.concat_ws(
        LINE,
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length("payload").cast("string")),
    )
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        _id("response", "capture_id"),
        url,
        {
            "WARC-Refers-To": _id("response", "first"),
            "WARC-Profile": F.when(revisit, _SAME_PAYLOAD),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.concat(head, F.lit(RECORD_END), F.when(revisit, "").otherwise(F.col("payload"))),
    )
    to_response = {"WARC-Concurrent-To": _id("response", "capture_id")}
    as_request = to_response | {"Content-Type": F.lit("application/http; msgtype=request")}
    request = _record("request", _id("request", "capture_id"), url, as_request, F.concat("request", F.lit(RECORD_END)))
    as_fields = to_response | {"Content-Type": F.lit("application/warc-fields")}
    metadata = _record("metadata", _id("metadata", "capture_id"), url, as_fields, F.col("metadata"))
    records = known.select(F.explode(F.array_compact(F.array(response, request, metadata))).alias("value"))
    # The join has dealt captures out by hash, so an archive of so many records has about the wanted size.
    per_file = max(1, 3 * n * ARCHIVE_BYTES // (size + n * _HEADER_BYTES + 1))
    options = {"lineSep": RECORD_END, "compression": "gzip", "maxRecordsPerFile": per_file}
    records.write.options(**options).text(folder)


def _records(archive: bytes) -> Iterator[dict]:
    """The records of an archive, by their stated lengths."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:end].decode().split(LINE)[1:])
        body, at = end + 4, end + 4 + int(fields["Content-Length"])
        yield {k.lower(): v for k, v in fields.items()} | {"block": archive[body:at]}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in (c.split() for c in _RECORD.split(", "))]
    )
    for content in (c.as_py() for batch in batches for c in batch.column("content")):
        rows = []
        for r in _records(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content):
            kind, is_page = r["warc-type"], r["warc-type"] in ("response", "revisit")
            head, _, payload = r["block"].partition(b"\r\n\r\n") if kind != "metadata" else (r["block"], b"", b"")
            size, digest = None, None
            if kind == "response":
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            elif kind == "revisit":  # the headers describe the payload that another record holds
                http = dict(line.lower().split(": ", 1) for line in head.decode().split(LINE)[1:])
                size, digest = int(http["content-length"]), r["warc-payload-digest"].removeprefix("sha256:")
            rows.append(
                {
                    "type": kind,
                    "record_id": r["warc-record-id"],
                    "concurrent_to": r.get("warc-concurrent-to"),
                    "refers_to": r.get("warc-refers-to"),
                    "url": r.get("warc-target-uri"),
                    "head": head.decode(errors="replace"),
                    "payload": payload.decode(errors="replace") if is_page else None,
                    "payload_bytes": size,
                    "payload_digest": digest,
                }
            )
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_parse, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit, with its request and metadata.

    Returns ``record_id``, ``url``, ``response`` (type, refers_to, head, payload, payload_bytes, payload_digest), ``request`` and
    ``metadata``, which are null if no such record is concurrent to the response. Of several records with one id, or several
    concurrent records of one type, one is taken: a response before a revisit, then the least digest or id. The archives are parsed once.
    """
    columns = ["type", "refers_to", "head", "payload", "payload_bytes", "payload_digest"]
    is_page = F.col("type").isin("response", "revisit")
    order = F.when(is_page, F.struct("type", "payload_digest"))

    def concurrent(kind: str) -> Column:
        own = (F.col("type") == kind) & F.col("concurrent_to").isNotNull()
        return F.min_by("head", F.when(own, F.col("record_id"))).alias(kind)

    capture = F.when(is_page, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("record_id")
    pages = [F.min_by(c, order).alias(f"_{c}") for c in ["url", *columns]]
    whole = records.groupBy(capture).agg(*pages, concurrent("request"), concurrent("metadata")).where("_type IS NOT NULL")
    response = F.struct(*(F.col(f"_{c}").alias(c) for c in columns)).alias("response")
    return whole.select("record_id", F.col("_url").alias("url"), response, "request", "metadata")
