"""WARC archives: write captures of pages, and put each capture together again from its records.

A capture is a transaction of a request, a response (or a revisit, if an equal
payload is stored already) and metadata.  The records name the response that
they belong to in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.tables import written
from martflow.operators.joins import join_by_key

#: Shorter payloads are always stored, since a revisit record would not save anything.
LEAST_SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, type string, uri string, concurrent_to string, refers_to string, "
           "digest string, headers map<string,string>, http string, payload binary")


def record_id(kind: str, key: str) -> Column:
    """A stable record id: the same capture gets the same ids when it is written again."""
    text = F.md5(F.concat(F.lit(f"{kind} "), F.col(key).cast("string")))
    parts = [F.substring(text, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, ident: Column, fields: dict[str, Column], block: Column) -> Column:
    """Text of one record without its last line break, which the text writer adds.  Null fields are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), ident)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def with_first_copies(captures: DataFrame) -> DataFrame:
    """Add the payload's SHA-256 and, for a repeated payload, the smallest key that has it (``first_key``)."""
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    repeated = captures.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest") \
        .agg(F.min("key").alias("first_key"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    # Stored, the list has a known size: a short one is broadcast, and the payloads stay where they are.
    return join_by_key(captures, written(repeated, "repeated-payloads"), "digest", "key", "left")


def write_archives(captures: DataFrame, path: str) -> None:
    """Write captures (key, uri, date, payload, request, metadata) as gzipped WARC files.

    ``request`` is the text of the HTTP request and ``metadata`` that of the
    metadata record; where one is null, the record is left out.  A null payload is empty.  Of equal
    payloads of ``LEAST_SHARED_BYTES`` or more, that with the smallest key is
    stored, and the others are revisits that refer to it.  Keys are unique.
    """
    rows = with_first_copies(captures.select("key", "uri", "date", "request", "metadata",
                                             F.coalesce("payload", F.lit(b"")).alias("payload")))
    ident, is_revisit = record_id("response", "key"), F.col("first_key") < F.col("key")
    date = F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    uri = F.regexp_replace("uri", r"[\r\n]", "")
    shared = {"WARC-Target-URI": uri, "WARC-Date": date}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    response = _record(F.when(is_revisit, "revisit").otherwise("response"), ident, shared | {
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Refers-To": F.when(is_revisit, record_id("response", "first_key")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response")},
        F.concat(http, F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))))
    others = [F.when(F.col(column).isNotNull(), _record(kind, record_id(kind, "key"), shared | {
        "WARC-Concurrent-To": ident, "Content-Type": F.lit(content_type)}, F.col(column)))
        for kind, column, content_type in (("request", "request", "application/http; msgtype=request"),
                                           ("metadata", "metadata", "application/warc-fields"))]
    rows.select(F.explode(F.array_compact(F.array(others[0], response, others[1]))).alias("value")) \
        .write.option("compression", "gzip").option("lineSep", "\n").text(path)


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = [line.decode("utf-8", "replace").partition(":") for line in lines]
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _row(headers: dict[str, str], block: bytes) -> dict:
    http, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    return {"record_id": headers.get("warc-record-id"), "type": headers.get("warc-type"),
            "uri": headers.get("warc-target-uri"), "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"), "digest": headers.get("warc-payload-digest"),
            "headers": list(headers.items()), "http": http.decode("utf-8", "replace"), "payload": payload}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the lines of whole files, in order; a block ends by its length, whatever it holds."""
    kind = pa.struct([(n, pa.string()) for n in ("record_id", "type", "uri", "concurrent_to", "refers_to", "digest")]
                     + [("headers", pa.map_(pa.string(), pa.string())), ("http", pa.string()),
                        ("payload", pa.binary())])
    file, head, headers, block, missing = None, [], None, [], 0
    out, size = [], 0
    for batch in batches:
        for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != file:
                file, head, headers = name, [], None
            if headers is None:
                if line.startswith(b"WARC/") and not head or head and line != b"\r":
                    head.append(line)
                elif head:
                    headers, head, block = _headers(head[1:]), [], []
                    missing = int(headers.get("content-length", 0))
            else:
                block.append(line)
                missing -= len(line) + 1
            if headers is not None and missing <= 0:
                data = b"\n".join([*block, b""])
                out.append(_row(headers, data[:int(headers.get("content-length", 0))]))
                size, headers = size + len(data), None
        if size > 8_000_000:
            yield pa.RecordBatch.from_struct_array(pa.array(out, kind))
            out, size = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(out, kind))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzipped WARC files under ``path``.

    A gzipped file is read by one task from its start, line by line, so a task holds one record at a time however
    large the file is.  Files that do not end in ``.gz`` could be split within a record, so a folder that has any is an error.
    """
    other = [f for f in spark.read.format("binaryFile").load(path).inputFiles() if not f.endswith(".gz")]
    if other:
        raise ValueError(f"{len(other)} files under {path} are not gzipped, such as {other[0]}")
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(path)
    return lines.select("_metadata.file_path", F.col("value").cast("binary").alias("line")).mapInArrow(_parse, RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: the response or revisit, with its requests and metadata nested in arrays.

    Records of other types, and records that belong to no capture, are left out.
    """
    is_capture = F.col("type").isin("response", "revisit")
    beside = F.struct("record_id", "http", F.col("payload").cast("string").alias("text"))
    whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    grouped = records.where(is_capture | F.col("type").isin("request", "metadata")) \
        .groupBy(F.when(is_capture, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture")) \
        .agg(F.collect_list(F.when(is_capture, whole)).alias("captures"),
             *[F.collect_list(F.when(F.col("type") == kind, beside)).alias(name)
               for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    return grouped.where("capture is not null").select(F.explode("captures").alias("c"), "requests", "metadata") \
        .select("c.*", "requests", "metadata")
