"""Write pages to WARC files and make whole-file gzip archives readable record by record.

Some tools compress an archive as one gzip stream, which can only be read from its start. The
normaliser inflates such a file once, in bounded memory, writes every record as a gzip member of
its own, and puts an index of offsets beside it. Files go to storage that all executors share."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, functions as F

from obskit.session import shared_folder, stored

#: Payloads of at least this many bytes are stored once.
LEAST_SHARED = 1000
#: Bytes read or inflated at a time.
CHUNK = 1 << 20
LEVEL = 1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_records(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `payload` (the html in UTF-8; null is empty), its `digest` (SHA-1) and `refers_to`.

    Of equal payloads of at least LEAST_SHARED bytes, the one with the largest page_id is stored, and
    the others refer to it. Rows that repeat that page are stored too."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy(F.col("digest").alias("of")).agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(large.where("n > 1").drop("n"), F.col("digest") == F.col("of"), "left")
    return rows.select("page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """One gzip stream per partition; returns the files' paths (`path`)."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        packer = zlib.compressobj(LEVEL, wbits=31)
        for batch in batches:
            for row in batch.to_pylist():
                out = out or _create(path)
                out.write(packer.compress(record_bytes(date=date, **row)))
        if out:
            out.write(packer.flush())
            out.close()
            yield pa.record_batch([[path]], names=["path"])

    return stored(records.mapInArrow(write, "path string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive (`path`) with a gzip member per record; returns the new paths.

    Beside each file lies `<path>.index`, with a line of offset, length and record id per record."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                with _open(path) as source, _create(target) as out, _create(f"{target}.index") as index:
                    offset = 0
                    for record in split_records(inflated(iter(lambda: source.read(CHUNK), b""))):
                        packer = zlib.compressobj(LEVEL, wbits=31)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        index.write(f"{offset} {len(member)} {headers(record)['warc-record-id']}\n".encode())
                        offset += len(member)
                yield pa.record_batch([[target]], names=["path"])

    return stored(_spread(archives).mapInArrow(rewrite, "path string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """`page_id`, `record_type`, `payload_bytes` and `payload_digest` (of the full payload), `refers_to` and
    `payload` (null for revisits), each record found through the file's index."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _open(f"{path}.index") as index:
                    places = [line.split(b" ") for line in index.read().splitlines()]
                rows, held = [], 0
                with _open(path) as archive:
                    for _, length, _ in places:
                        rows.append(_parsed(zlib.decompress(archive.read(int(length)), wbits=31)))
                        held += len(rows[-1]["payload"] or b"")
                        if held >= 16 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, _ROW)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _ROW)

    return _spread(archives).mapInArrow(read, "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


_ROW = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def archive_pages(pages: DataFrame, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write all pages to archives, normalise these and read them back, as `read_archives` returns them.

    Repeated rows are written each time; other columns are ignored; an empty table gives no rows."""
    folder = shared_folder(pages.sparkSession, "warc")
    return read_archives(normalise_archives(write_archives(page_records(pages), folder, date), folder))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response with the page, or a revisit that has only the response's HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_urn(refers_to)}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def inflated(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces of at most CHUNK bytes."""
    stream = zlib.decompressobj(wbits=31)
    for chunk in chunks:
        while chunk:
            if stream.eof:
                stream = zlib.decompressobj(wbits=31)
            yield stream.decompress(chunk, CHUNK)
            chunk = stream.unused_data if stream.eof else stream.unconsumed_tail
    if not stream.eof:
        rest = stream.flush()
        if not stream.eof:
            raise ValueError("the archive ends inside a gzip member")
        yield rest


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from an archive's content, holding one record and one piece at most."""
    held, wanted = bytearray(), 0
    for piece in pieces:
        held += piece
        while True:
            if not wanted:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                wanted = end + 8 + int(headers(bytes(held[: end + 4]))["content-length"])
            if len(held) < wanted:
                break
            yield bytes(held[:wanted])
            del held[:wanted]
            wanted = 0
    if held:
        raise ValueError("the archive ends inside a record")


def headers(record: bytes) -> dict[str, str]:
    """The named fields that open a record or an HTTP message, by lower-case name."""
    lines = record[: record.index(b"\r\n\r\n")].decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _parsed(record: bytes) -> dict:
    fields = headers(record)
    block = record[record.index(b"\r\n\r\n") + 4 : -4]
    row = {"page_id": _page(fields["warc-record-id"]), "record_type": fields["warc-type"]}
    if fields["warc-type"] == "revisit":
        return row | {"payload_bytes": int(headers(block)["content-length"]), "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                      "refers_to": _page(fields["warc-refers-to"]), "payload": None}
    payload = block[block.index(b"\r\n\r\n") + 4 :]
    return row | {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "refers_to": None, "payload": payload}


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _spread(paths: DataFrame) -> DataFrame:
    """A few files to a task."""
    return paths.repartition(max(1, paths.sparkSession.sparkContext.defaultParallelism * 4))


def arrow_address(path: str) -> str:
    """The path as Arrow spells it: Spark's names for S3 storage (s3a, s3n) are all s3 there.

    Arrow takes credentials and region from the environment or the machine's role, not from Spark's settings; for
    hdfs:// addresses every executor needs libhdfs."""
    scheme, mark, rest = path.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else path


def _open(path: str) -> pa.NativeFile:
    files, name = FileSystem.from_uri(arrow_address(path))
    return files.open_input_stream(name, compression=None)


def _create(path: str) -> pa.NativeFile:
    files, name = FileSystem.from_uri(arrow_address(path))
    files.create_dir(name.rpartition("/")[0], recursive=True)
    return files.open_output_stream(name, compression=None)
