"""Web archives: write pages as WARC, make every record seekable, read them back.

Spark writes each partition as one gzip stream of WARC records, the form in
which many crawls are stored and in which no record can be read alone. The
normaliser inflates every such file once, front to back, rewrites each record
as its own gzip member and leaves an offset index beside the archive. Readers
then fetch any record by its offset.

Tasks reach the archives through ``pyarrow.fs``, so the folder may be a local
path or any store that library knows (hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.storage import lookup_join, stored
from riskbook.session import run_folder

CHUNK = 1 << 20
CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "archive string, offset long, length long"
_RECORDS = ("record_id string, record_type string, refers_to string, url string, payload binary, "
            "payload_bytes long, payload_digest string")
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_OF_CONV = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes."""
    sha = F.sha1(F.encode(payload, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(sha, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), _BASE32_OF_CONV, _BASE32)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (``page_id, url, html``) with digest, record type and the page that a revisit refers to.

    Of equal payloads of at least ``least_bytes`` bytes the smallest
    ``page_id`` (null counts as smallest) is the response and the others
    revisit it. Of rows that repeat this id, one is the response.
    """
    html = F.coalesce("html", F.lit(""))
    rows = stored(pages.select(
        "page_id", "url", html.alias("html"), payload_digest(html).alias("payload_digest"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.monotonically_increasing_id().alias("_row")), "pages")
    first = F.min(F.struct("page_id", "_row")).alias("_first")
    repeated = stored(rows.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                      .agg(first, F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"), "repeated-payloads")
    revisit = F.col("_first").isNotNull() & (F.col("_row") != F.col("_first._row"))
    return (lookup_join(rows, repeated, ["payload_digest"])
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("_first.page_id"))).drop("_first", "_row"))


def warc_record(date: str) -> Column:
    """One WARC/1.1 record, without its last line feed, from the columns of :func:`with_revisits`."""
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    clean_url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("payload_bytes"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    refers = F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}{CRLF}WARC-Refers-To: "),
                                      name(F.col("refers_to")), F.lit(CRLF))).otherwise("")
    return F.concat(
        F.lit("WARC/1.1" + CRLF), F.lit("WARC-Type: "), F.col("record_type"),
        F.lit(CRLF + "WARC-Record-ID: "), name(F.col("page_id")), F.lit(f"{CRLF}WARC-Date: {date}{CRLF}"), refers,
        F.lit("WARC-Target-URI: "), clean_url, F.lit(CRLF + "WARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.lit(f"{CRLF}Content-Type: application/http; msgtype=response{CRLF}Content-Length: "),
        F.octet_length(block), F.lit(CRLF * 2), block, F.lit(CRLF + "\r"))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write one WARC record per page into ``folder``, each file one gzip stream."""
    (with_revisits(pages, least_bytes).select(warc_record(date).alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\n").text(folder))


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri).replace("s3a://", "s3://"))


def _inflated(stream) -> Iterator[bytes]:
    """The bytes of a gzip file of one or more members, in pieces of bounded size."""
    inflate = zlib.decompressobj(wbits=31)
    while piece := stream.read(CHUNK):
        while piece:
            yield inflate.decompress(piece, CHUNK)
            piece = inflate.unconsumed_tail
            if inflate.eof:
                piece, inflate = inflate.unused_data, zlib.decompressobj(wbits=31)


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split(CRLF)
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole WARC records, closing blank lines included, from a stream of bytes."""
    held, end = bytearray(), None
    for piece in pieces:
        held += piece
        while True:
            if end is None:
                head = held.find(b"\r\n\r\n")
                if head < 0:
                    break
                end = head + 8 + int(_headers(bytes(held[:head]))["content-length"])
            if len(held) < end:
                break
            yield bytes(held[:end])
            del held[:end]
            end = None
    if held:
        raise ValueError(f"the archive ends inside a record, {len(held)} bytes after the last whole one")


def normalise_archives(spark: SparkSession, folder: str, target: str) -> None:
    """Rewrite every gzip file in ``folder`` as a seekable archive in ``target``.

    Beside each ``.warc.gz`` lies an ``.index.json`` with a line per record:
    archive, offset and length. Files appear under their final names only
    when complete, so a task that runs again replaces them by equal ones.
    """
    paths = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")

    def rewrite(batches):
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            store, source = _open_store(path)
            out, root = _open_store(target)
            out.create_dir(root, recursive=True)
            name = re.sub(r"(\.txt|\.warc)?\.gz$", "", source.rsplit("/", 1)[-1])
            final, part = f"{root}/{name}", f"{root}/_{uuid.uuid4().hex}"
            offset, n = 0, 0
            with (store.open_input_stream(source, compression=None) as stream,
                  out.open_output_stream(f"{part}.gz", compression=None) as archive,
                  out.open_output_stream(f"{part}.json", compression=None) as index):
                for record in split_records(_inflated(stream)):
                    member = gzip.compress(record, 6, mtime=0)
                    archive.write(member)
                    line = {"archive": f"{name}.warc.gz", "offset": offset, "length": len(member)}
                    index.write((json.dumps(line) + "\n").encode())
                    offset, n = offset + len(member), n + 1
            out.move(f"{part}.gz", f"{final}.warc.gz")
            out.move(f"{part}.json", f"{final}.index.json")
            yield pa.RecordBatch.from_pydict({"archive": [final], "records": [n]})

    n = max(1, paths.count())
    (paths.repartitionByRange(n, "path").mapInArrow(rewrite, "archive string, records long")
     .write.format("noop").mode("overwrite").save())


def _parsed(record: bytes) -> dict:
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    warc, revisit = _headers(head), b"WARC-Type: revisit" in head
    page = lambda uri: re.sub("^<urn:page:|>$", "", uri) if uri else None
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {warc['warc-record-id']} does not match its digest")
    return {"record_id": page(warc["warc-record-id"]), "record_type": warc["warc-type"],
            "refers_to": page(warc.get("warc-refers-to")), "url": warc["warc-target-uri"],
            "payload": None if revisit else payload,
            "payload_bytes": int(_headers(http)["content-length"]) if revisit else len(payload), "payload_digest": digest}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the seekable archives in ``folder``, fetched by the offsets of their indexes."""
    index = spark.read.schema(_INDEX).option("pathGlobFilter", "*.index.json").json(folder)
    schema = spark.createDataFrame([], _RECORDS).schema

    def fetch(batches):
        store, root = _open_store(folder)
        held, file = None, None
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                if place["archive"] != held:
                    held, file = place["archive"], store.open_input_file(f"{root}/{place['archive']}")
                file.seek(place["offset"])
                rows.append(_parsed(gzip.decompress(file.read(place["length"]))))
                if len(rows) == 500:
                    yield from _batch(rows)
                    rows = []
            yield from _batch(rows)

    def _batch(rows):
        return pa.Table.from_pylist(rows, _ARROW_RECORDS).to_batches()

    return index.mapInArrow(fetch, schema)


_ARROW_RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives in a new shared folder, make them seekable and list their records.

    One row per page: ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``. Null html counts as an empty payload; an empty table gives
    an empty result.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "archives")
    write_archives(pages, f"{folder}/streams")
    normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    page = lambda c: F.expr(f"try_cast({c} AS bigint)").alias("page_id" if c == "record_id" else c)
    return read_archives(spark, f"{folder}/records").select(
        page("record_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"), "url")
