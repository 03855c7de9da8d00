"""WARC archives in Zstandard: one frame a record, with the dictionary in the file's first frame.

An archive starts with a skippable frame that holds the dictionary its
records are compressed with. Every record is a frame of its own, so a reader
takes them one at a time and can start at any of them. Reading checks each
record's headers, lengths and payload digest.

Archives of other writers are read as well: responses and revisits are
returned, all other records (warcinfo, request, metadata and so on) are
skipped, and chunked responses are put together.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.blocks import slices
from ordertide.llm.token_shards import file_system
from ordertide.session import run_folder
from ordertide.sources.tables import read_table

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
_FRAME = "<II"  # magic number and length
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
RECORDS = "record_id string, page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
_ZSTD_MAGIC = bytes.fromhex("28b52ffd")


class WarcError(ValueError):
    """An archive or record that isn't well formed."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE_URN}{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes, first: bytes, strict: bool = True) -> dict[str, str]:
    """Header fields by lower-case name. What servers sent may be malformed, so only a record's own header is ``strict``."""
    start, *lines = head.split(b"\r\n")
    if not start.startswith(first):
        raise WarcError(f"{start[:40]!r} where {first.decode()} should be")
    pairs = [x.decode("utf-8", "strict" if strict else "replace").partition(":") for x in lines]
    if strict and any(not sep for _, sep, _ in pairs):
        raise WarcError("a header line without a colon")
    return {k.strip().lower(): v.strip() for k, sep, v in pairs if sep}


def _joined_chunks(body: bytes) -> bytes | None:
    """The payload of a chunked body; None where it isn't one, as some writers join chunks but keep the header."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].partition(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _page_of(record: str | None) -> int | None:
    """The page_id in the id of a record that this module wrote."""
    number = (record or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number.isdecimal() else None


def parse_record(data: bytes) -> dict | None:
    """Read one record back, None for one that is neither response nor revisit.

    Raises WarcError where headers, lengths or digest don't hold. A digest by
    another hash than SHA-1 isn't compared, and a missing one is worked out.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    try:
        length, kind, record = int(fields["content-length"]), fields["warc-type"], fields["warc-record-id"]
    except KeyError as missing:
        raise WarcError(f"a record without {missing}") from None
    if not gap or rest[length:] != b"\r\n\r\n":
        raise WarcError(f"{record}: its block doesn't have the {length} bytes stated")
    if kind not in ("response", "revisit") or not fields.get("content-type", "application/http").startswith("application/http"):
        return None
    http, _, body = rest[:length].partition(b"\r\n\r\n")
    sent = _fields(http, b"HTTP/", strict=False) if http or kind == "response" else {}
    stated = int(sent["content-length"]) if sent.get("content-length", "").isdecimal() else None
    chunked = "chunked" in sent.get("transfer-encoding", "").lower()
    payload = _joined_chunks(body) if chunked else None
    payload = body if payload is None else payload
    method, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    if kind == "response":
        own = payload_digest(payload)
        # Writers differ in whether a chunked payload's digest is taken before or after joining.
        same = method != "sha1" or digest == own or (chunked and digest == payload_digest(body))
        if not same or (stated not in (None, len(payload)) and not chunked and "warc-truncated" not in fields):
            raise WarcError(f"{record}: its payload doesn't match the length or digest stated")
        digest = own
    return {
        "record_id": record.strip("<>"),
        "page_id": _page_of(record),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "payload": payload if kind == "response" else None,
        "payload_bytes": len(payload) if kind == "response" else stated,
        "payload_digest": digest or None,
        "refers_to": _page_of(fields.get("warc-refers-to")),
    }


def train_dictionary(samples: list[bytes], size: int = 32 << 10) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like ``samples``, or None where they are too few for one."""
    try:
        return zstandard.train_dictionary(size, [s[:8192] for s in samples[:2000]])
    except zstandard.ZstdError:
        return None


def read_archive(path: str) -> Iterator[dict]:
    """The records of one archive, frame by frame."""
    store, inner = file_system(path)
    with store.open_input_stream(inner, compression=None) as f:
        data, dictionary = f.read(struct.calcsize(_FRAME)), None
        if len(data) == struct.calcsize(_FRAME):
            magic, length = struct.unpack(_FRAME, data)
            if magic == DICTIONARY_FRAME:
                body = f.read(length)
                if len(body) != length:
                    raise WarcError(f"{path}: its dictionary is cut short")
                if body.startswith(_ZSTD_MAGIC):  # the dictionary may be compressed itself
                    body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
                dictionary, data = zstandard.ZstdCompressionDict(body), b""
        reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
        while data or (data := f.read(1 << 16)):
            frame, parts = reader.decompressobj(), []
            while not frame.eof:
                if not data and not (data := f.read(1 << 16)):
                    raise WarcError(f"{path}: its last record is cut short")
                parts.append(frame.decompress(data))
                data = b""
            data = frame.unused_data
            if record := parse_record(b"".join(parts)):
                yield record


def repeated_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """digest and original (largest page_id) of each payload of ``least_bytes`` or more that several pages have."""
    same = pages.filter(F.octet_length("html") >= least_bytes).groupBy("digest")
    return same.agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "original")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) as archives under ``folder`` and return their paths.

    Of equal payloads of at least ``least_bytes``, the page with the largest
    page_id is a response and the others revisit it. A null html is an empty
    payload. The small table of repeated payloads is written first, so that
    Spark knows its size when it joins.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    repeated_payloads(pages, least_bytes).write.parquet(f"{folder}/repeated")
    repeated = pages.sparkSession.read.schema("digest string, original long").parquet(f"{folder}/repeated")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        out = compressor = None
        for batch in slices(batches, "html"):
            records = []
            for row in batch.to_pylist():
                refers_to = row["original"] if row["original"] != row["page_id"] else None
                records.append(format_record(row["page_id"], row["url"], row["html"].encode(), refers_to, date))
            if out is None:
                store, inner = file_system(f"{folder}/archives")
                store.create_dir(inner, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.zst"
                out = store.open_output_stream(f"{inner}/{name}", compression=None)  # the records are compressed already
                dictionary = train_dictionary(records)
                if dictionary:
                    body = dictionary.as_bytes()
                    out.write(struct.pack(_FRAME, DICTIONARY_FRAME, len(body)) + body)
                compressor = zstandard.ZstdCompressor(dict_data=dictionary) if dictionary else zstandard.ZstdCompressor()
            for record in records:
                out.write(compressor.compress(record))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/archives/{name}"]})

    joined = pages.join(repeated, "digest", "left").select("page_id", "url", "html", "original")
    joined.mapInArrow(write, "path string").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema("path string").parquet(f"{folder}/manifest")


def read_archives(paths: DataFrame) -> DataFrame:
    """All responses and revisits of the archives in column ``path``.

    payload is null for revisits, the rest describes the full payload. page_id
    and refers_to are null for records of other writers.
    """

    def read(batches):
        schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                some, size = [], 0
                for record in read_archive(path):
                    some.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(some, schema)
                        some, size = [], 0
                yield pa.RecordBatch.from_pylist(some, schema)

    return paths.repartition(max(1, paths.count()), "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table and describe each page's record as read back from the archives."""
    paths = write_archives(read_table(spark, data_dir, "pages"), run_folder(spark, "warc"))
    return read_archives(paths).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
