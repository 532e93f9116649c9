"""Web archives in which every page's payload is stored once.

Records are written in the WARC format. The headers of all records, which are
small, are shuffled by payload digest: the record with the smallest id keeps its
payload as ``response``, and each other one becomes a ``revisit`` that refers to
it. Then records meet their decisions again and are written with fresh headers,
one gzip file for each of Spark's partitions. A reading task holds one whole file,
but only a few of its records at a time.

Records may be pages, or come from archives (:func:`read_archives`), revisits
among them; these are joined to the response with their digest wherever it is now.

* A NULL payload without a digest is an empty one. Payloads under 100 bytes are never revisits.
* Records without an id come last when the smallest is chosen; they refer to others, but none refers to them.
* Rows that repeat both id and payload are records of their own. Where theirs is the smallest id, each is a response.
* An empty table gives an archive without records; further columns are left out.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.work_tables import stored
from tillflow.session import new_schema_dir
from tillflow.sources.tables import read_table

#: Smaller payloads cost less than the headers of a revisit.
LEAST_BYTES = 100
#: Bytes of payload that a reading task hands over at once.
BATCH_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Pages as records: ``id``, ``url``, ``payload`` (binary), ``digest`` and ``size``."""
    content = F.coalesce(pages[payload].cast("binary"), F.lit(b"").cast("binary"))
    return pages.select(pages[key].alias("id"), pages[url].alias("url"), content.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("bigint")})


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``id``, ``digest`` and ``refers_to`` of the records that need no payload of their own."""
    headers = stored(records.select("id", "digest", "size", F.col("payload").isNull().alias("bare")), "record-headers")
    originals = stored(headers.groupBy("digest").agg(
        F.min(F.when(~F.col("bare"), F.col("id"))).alias("refers_to"), F.count("*").alias("n")).filter("n > 1"), "originals")
    again = headers.join(originals, "digest").filter(
        F.col("bare") | ((F.col("size") >= LEAST_BYTES) & ~F.col("id").eqNullSafe(F.col("refers_to"))
                         & F.col("refers_to").isNotNull()))
    return again.select("id", "digest", "refers_to").distinct()


def _line(name: str, value: Column | str) -> Column:
    """A header line; none where the value is NULL."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))


def _one_line(text: Column) -> Column:
    """Text that can't end a header line."""
    return F.replace(F.replace(text.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _record_id(key: Column, digest: Column) -> Column:
    name = F.md5(F.concat_ws("/", key.cast("string"), digest))
    parts = [F.substring(name, first, size) for first, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def warc_record(date: str) -> Column:
    """A record as text, from ``id``, ``url``, ``payload``, ``digest``, ``size``, ``revisit`` and ``refers_to``.

    A revisit keeps the response's own header, which tells the length of the payload.
    The last line feed is missing, as Spark's text writer adds one.
    """
    revisit = F.col("revisit")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"),
                    _line("Content-Length", F.col("size")), F.lit(_END))
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("payload").cast("string")))
    target = F.when(revisit, F.col("refers_to"))
    return F.concat(
        F.lit(f"WARC/1.1{_END}"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("id"), F.col("digest"))), _line("WARC-Date", date),
        _line("WARC-Target-URI", _one_line(F.col("url"))), _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Profile", F.when(revisit, PROFILE)),
        _line("WARC-Refers-To", F.when(target.isNotNull(), _record_id(target, F.col("digest")))),
        _line("Page-ID", _one_line(F.col("id"))), _line("Refers-To-Page-ID", _one_line(target)),
        _line("Content-Type", "application/http; msgtype=response"), _line("Content-Length", F.octet_length(body)),
        F.lit(_END), body, F.lit(_END + "\r"))


def write_archives(records: DataFrame, folder: str, date: dt.datetime | None = None) -> None:
    """Write all records to gzip files in a new ``folder``, each payload once.

    ``records`` has ``id``, ``url``, ``payload`` (NULL in a revisit), ``digest`` and ``size``.
    """
    records = records.select("id", "url", "payload", "digest", "size")
    revisits = stored(resolve_revisits(records), "revisits").select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), "refers_to", F.lit(True).alias("revisit"))
    rows = records.join(revisits, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    rows = rows.withColumn("revisit", F.coalesce("revisit", F.lit(False)))
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.select(warc_record(stamp).alias("value")).write.option("compression", "gzip").text(folder)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """The header lines up to an empty one, by lower-case name."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(": ")
        fields[name.lower()] = value
    return fields


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], int, bytes | None]]:
    """Header fields, payload size and payload of each record of a gzip file; revisits have no payload."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as stream:
        while (version := stream.readline()):
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not the start of a record: {version[:40]!r}")
            fields = _fields(stream)
            block = io.BytesIO(stream.read(int(fields["content-length"])))
            stream.read(4)
            block.readline()
            size = int(_fields(block)["content-length"])
            payload = None if fields["warc-type"] == "revisit" else block.read()
            if payload is not None and f"sha256:{hashlib.sha256(payload).hexdigest()}" != fields["warc-payload-digest"]:
                raise ValueError(f"the payload of {fields['warc-record-id']} differs from its digest")
            yield fields, size, payload


def read_archives(spark: SparkSession, folder: str, id_type: str = "string", payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, checked against their digests.

    Returns ``id``, ``url``, ``payload`` (NULL in revisits, and everywhere without
    ``payloads``), ``digest``, ``size``, ``type`` and ``refers_to``.
    """
    names = ["id", "url", "payload", "digest", "size", "type", "refers_to"]
    kinds = [pa.string(), pa.string(), pa.binary(), pa.string(), pa.int64(), pa.string(), pa.string()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for archive in files.column("content"):
                rows, waiting = [], 0
                for fields, size, payload in records_of(archive.as_py()):
                    rows.append((fields.get("page-id"), fields.get("warc-target-uri"), payload if payloads else None,
                                 fields["warc-payload-digest"].partition(":")[2], size, fields["warc-type"],
                                 fields.get("refers-to-page-id")))
                    waiting += 200 + len(payload or b"") * payloads
                    if waiting >= BATCH_BYTES:
                        yield batch(rows)
                        rows, waiting = [], 0
                yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    found = files.mapInArrow(read, "id string, url string, payload binary, digest string, size bigint, type string, "
                                   "refers_to string")
    return found.withColumns({name: F.col(name).cast(id_type) for name in ("id", "refers_to")})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, and list the records as read back from the archives."""
    pages = read_table(spark, folder, "pages")
    archives = new_schema_dir(spark, "page-archives")
    write_archives(page_records(pages), archives)
    return read_archives(spark, archives, pages.schema["page_id"].dataType.simpleString(), payloads=False).select(
        F.col("id").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to")
