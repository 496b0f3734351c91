"""WARC archives of pages, and a normaliser for archives written as one gzip stream.

Archives are best read at random when every record is a gzip member of its own.
Some writers compress a whole file as one stream instead. The normaliser
inflates such a stream once, in pieces of bounded size, rewrites every record as
its own member, and writes an index of offsets beside the new archive.

A page whose payload equals that of a page with a larger id becomes a revisit
record, which refers to that page and has no payload of its own.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.grouping import join_groups
from clickflow.llm.words import text_slices
from clickflow.session import materialize, work_path

READ_BYTES = 1 << 20
_GZIP = 31  # zlib's window size for gzip headers
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    """A page's id as a record id; a random one, which is never below 2**64, for a page without."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.UUID(int=page_id % (1 << 64))}>"


def page_of(urn: str) -> int | None:
    page_id = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    if page_id >> 64:
        return None
    return page_id - (1 << 64) if page_id >> 63 else page_id


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit if it refers to another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    uri = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(head: bytes) -> dict[str, str]:
    """The named fields of a record's or a response's head."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def inflate(stream) -> Iterator[bytes]:
    """A gzip file's content in pieces, whatever number of members it has."""
    unzip = zlib.decompressobj(_GZIP)
    while data := stream.read(READ_BYTES):
        while data:
            yield unzip.decompress(data, READ_BYTES)
            if unzip.eof:
                data, unzip = unzip.unused_data, zlib.decompressobj(_GZIP)
            else:
                data = unzip.unconsumed_tail


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream into whole records by their stated lengths."""
    held = bytearray()
    need = None
    for piece in pieces:
        held += piece
        while True:
            if need is None and (end := held.find(b"\r\n\r\n")) >= 0:
                need = end + 8 + int(headers(bytes(held[:end]))["content-length"])
            if need is None or len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError(f"archive ends inside a record: {len(held)} bytes left")


def write_stream(stream, parts: Iterator[bytes]) -> None:
    """Write ``parts`` as one gzip stream."""
    zipped = zlib.compressobj(1, zlib.DEFLATED, _GZIP)
    for part in parts:
        stream.write(zipped.compress(part))
    stream.write(zipped.flush())


def normalise(source, target, index) -> int:
    """Rewrite an archive with one gzip member for each record; return their number.

    ``index`` gets a JSON line for each record: id, offset and length.
    """
    offset = count = 0
    for one in records(inflate(source)):
        zipped = zlib.compressobj(1, zlib.DEFLATED, _GZIP)
        member = zipped.compress(one) + zipped.flush()
        target.write(member)
        urn = headers(one[:one.find(b"\r\n\r\n")])["warc-record-id"]
        index.write(json.dumps({"id": urn, "offset": offset, "length": len(member)}).encode() + b"\n")
        offset, count = offset + len(member), count + 1
    return count


def read_indexed(archive, index) -> Iterator[dict]:
    """Read an archive's records by its index, each member on its own."""
    for line in index.read().splitlines():
        entry = json.loads(line)
        archive.seek(entry["offset"])
        head, _, block = zlib.decompress(archive.read(entry["length"]), _GZIP).partition(b"\r\n\r\n")
        fields = headers(head)
        http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
        response = fields["warc-type"] == "response"
        yield {
            "page_id": page_of(fields["warc-record-id"]),
            "payload_bytes": len(payload) if response else int(headers(http)["content-length"]),
            "payload_digest": payload_digest(payload) if response else fields["warc-payload-digest"].removeprefix("sha1:"),
            "record_type": fields["warc-type"],
            "refers_to": page_of(fields["warc-refers-to"]) if "warc-refers-to" in fields else None}


def _write(folder: str, date: str):
    def write(batches):
        # Every attempt writes a file of its own; only those of finished tasks are listed.
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.gz"

        def parts():
            for batch in text_slices(batches, "html"):
                for row in batch.to_pylist():
                    yield record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)

        with store.open_output_stream(f"{root}/{name}", compression=None) as stream:
            write_stream(stream, parts())
        yield pa.RecordBatch.from_pydict({"name": [name]})
    return write


def _normalise(folder: str):
    def rewrite(batches):
        store, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                new = f"{uuid.uuid4().hex}.warc.gz"
                with (store.open_input_stream(f"{root}/{name}", compression=None) as source,
                      store.open_output_stream(f"{root}/{new}", compression=None) as target,
                      store.open_output_stream(f"{root}/{new}.index", compression=None) as index):
                    count = normalise(source, target, index)
                yield pa.RecordBatch.from_pydict({"name": [new], "records": [count]})
    return rewrite


def _read(folder: str):
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches):
        store, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_file(f"{root}/{name}") as archive, store.open_input_stream(
                        f"{root}/{name}.index", compression=None) as index:
                    rows = list(read_indexed(archive, index))
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return read


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream each, one
    for each partition, to a shared folder; return their names.

    Null html is an empty payload. Of pages with equal payloads the one with the
    largest page_id is a response and the others are revisits. Rows that repeat a
    page_id, or have none, are written once each; one without an id never has the
    largest. Other columns are not read.
    """
    digest = F.sha1(F.coalesce("html", F.lit(""))).alias("digest")
    digests = materialize(pages.select("page_id", digest), "digests")
    last = materialize(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1"), "groups")
    revisits = materialize(join_groups(digests, last, ["digest"], "n").where(
        "refers_to is not null and not page_id <=> refers_to").select(
        F.col("page_id").alias("of"), F.col("digest").alias("of_digest"), "refers_to").distinct(), "revisits")
    found = pages.select("page_id", "url", "html", digest).join(
        revisits, F.col("page_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")), "left")
    return materialize(found.select("page_id", "url", "html", "refers_to").mapInArrow(
        _write(folder, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"), "name string"), "archives")


def normalise_archives(names: DataFrame, folder: str) -> DataFrame:
    """Rewrite the named archives with a member for each record and an index beside each."""
    spread = names.repartition(max(1, names.count()), "name")
    return materialize(spread.mapInArrow(_normalise(folder), "name string, records long"), "normalised")


def read_archives(names: DataFrame, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record."""
    return names.select("name").repartition(max(1, names.count()), "name").mapInArrow(
        _read(folder), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as archives, normalise these and read them back by their indexes."""
    folder = work_path(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    written = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(normalise_archives(written, folder), folder)
