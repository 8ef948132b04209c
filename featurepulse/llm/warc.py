"""Web archives: writing captures as WARC files, reading them back, and a two-level capture index.

Repeated payloads are stored once: the capture with the smallest id is a full
response record, the others are revisit records that refer to it.

The index sorts captures by their reversed-host URL key into compressed blocks
and keeps a directory beside them, one row per block.  A lookup searches the
directory for the blocks that can hold a key, reads only those, and then byte
ranges of the archives.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepulse.llm.staging import staged
from featurepulse.llm.textbytes import slices

END = b"\r\n\r\n"
_ID = "urn:capture:"
_SAFE = "!#$%&'()*+,/:;=?@[]~"
_CAPTURE = "url_key string, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, file string, offset long, length long"


def url_key(url: str) -> str:
    """Sort key of a URL: the host's labels from right to left, then path and query.

    Captures of one domain and its subdomains stand together.  A text that is
    no URL is its own key.
    """
    try:
        parts = urlsplit(url)
        host = parts.hostname
    except ValueError:
        host = None
    if not host:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + (f"?{parts.query}" if parts.query else "")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, captured_at: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {captured_at}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe=_SAFE))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + END + block


def write_archives(pages: DataFrame, path: str, smallest_shared: int = 100, archive_bytes: int = 8 << 20, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Payloads of at least ``smallest_shared`` bytes that occur more than once
    are stored once; a repeated row of the one with the smallest id is stored
    as often as it occurs.  A null ``html`` is an empty payload.  Each archive file is
    closed once it holds ``archive_bytes``.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("digest")
    # Written first, so that Spark knows its size: where it is small, the payloads aren't shuffled for the join.
    repeated = staged(
        rows.where(F.octet_length("text") >= smallest_shared)
        .groupBy(digest)
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(F.unhex("digest").alias("payload"), "first_id"),
        "repeated-payloads",
    )
    records = rows.withColumn("digest", digest).join(repeated, F.unhex("digest") == F.col("payload"), "left")
    refers_to = F.when(F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    records = records.select("page_id", "url", "digest", refers_to.alias("refers_to"), "text")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def closed() -> pa.RecordBatch:
            return pa.record_batch([pa.array([END.join(held)], pa.binary()).cast(pa.string())], ["archive"])

        for batch in batches:
            for part in slices(batch):
                columns = [part[c].to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
                for page_id, url, sha, refers, text in zip(*columns, part["text"].cast(pa.binary()).to_pylist(), strict=True):
                    held.append(_record(page_id, url, text, sha, refers, captured_at))
                    size += len(held[-1])
                    if size >= archive_bytes:
                        yield closed()
                        held, size = [], 0
        if held:
            yield closed()

    # One row is one file; the line separator is the end mark of its last record.
    writer = records.mapInArrow(archives, "archive string").write
    writer.option("lineSep", END.decode()).option("maxRecordsPerFile", 1).text(path)


def parsed(content: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, length, header fields, block) of each record of an uncompressed archive."""
    at = 0
    while at < len(content):
        body = content.index(END, at) + len(END)
        fields = dict(line.split(": ", 1) for line in content[at : body - len(END)].decode().split("\r\n")[1:])
        stop = body + int(fields["Content-Length"])
        yield at, stop - at, fields, content[body:stop]
        at = stop + len(END)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder, with the place of the record.

    Digests of responses are computed from the stored payload; a revisit has
    those of the payload it refers to.
    """

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _CAPTURE.split(", ")]
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for offset, length, fields, block in parsed(content.as_buffer().to_pybytes()):
                    http, _, payload = block.partition(END)
                    page_id = fields["WARC-Record-ID"][len(_ID) + 1 : -1]
                    refers = fields.get("WARC-Refers-To", "")[len(_ID) + 1 : -1]
                    full = fields["WARC-Type"] == "response"
                    sha = hashlib.sha256(payload).hexdigest() if full else fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    size = len(payload) if full else int(http.rpartition(b"Content-Length: ")[2])
                    key = url_key(fields.get("WARC-Target-URI", ""))
                    rows.append((key, int(page_id) if page_id else None, fields["WARC-Type"], int(refers) if refers else None, size, sha, file.as_py(), offset, length))
                types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0)
    return files.select("path", "content").mapInArrow(captures, _CAPTURE)


def write_index(captures: DataFrame, path: str, block_lines: int = 3000) -> None:
    """Write the capture index to a new folder: sorted compressed ``blocks``, and the ``directory`` of their first and last keys."""
    names = captures.columns

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_lines):
                lines = batch.slice(at, block_lines).to_pylist()
                data = zlib.compress("\n".join(json.dumps([r[n] for n in names]) for r in lines).encode())
                yield pa.record_batch([pa.array([lines[0]["url_key"]]), pa.array([lines[-1]["url_key"]]), pa.array([data])], ["first_key", "last_key", "lines"])

    # The id splits a key that holds very many captures.
    ranged = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    numbered = ranged.mapInArrow(blocks, "first_key string, last_key string, lines binary").withColumn("block", F.monotonically_increasing_id())
    numbered.write.parquet(f"{path}/blocks")
    written = captures.sparkSession.read.schema(numbered.schema).parquet(f"{path}/blocks")
    written.select("first_key", "last_key", "block").orderBy("first_key", "last_key").write.parquet(f"{path}/directory")


class CaptureIndex:
    """Lookups in a capture index; holds its directory, a pair of keys and a number per block."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        directory = spark.read.schema("first_key string, last_key string, block long").parquet(f"{path}/directory")
        rows = directory.orderBy("first_key", "last_key").collect()
        self.first, self.last, self.blocks = ([r[i] for r in rows] for i in range(3))

    def lookup(self, urls: DataFrame) -> DataFrame:
        """All captures of the URLs in the column ``url``, each once; a null stands for captures without a URL.

        Tasks search the directory for the blocks that can hold each URL's key, and then those blocks for the keys.
        """
        shared = self.spark.sparkContext.broadcast((self.first, self.last, self.blocks))
        names = [c.split()[0] for c in _CAPTURE.split(", ")]
        schema = pa.schema([(n, pa.string() if n in ("url_key", "record_type", "payload_digest", "file") else pa.int64()) for n in names])

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first, last, blocks = shared.value
            for batch in batches:
                keys = {url_key(quote(url or "", safe=_SAFE)) for url in batch["url"].to_pylist()}
                found = [(block, key) for key in keys for block in blocks[bisect_left(last, key) : bisect_right(first, key)]]
                yield pa.record_batch([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], ["block", "key"])

        def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data, keys in zip(batch["lines"].to_pylist(), batch["keys"].to_pylist(), strict=True):
                    wanted = set(keys)
                    rows = (json.loads(line) for line in zlib.decompress(data).decode().split("\n"))
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows if row[0] in wanted], schema)

        asked = urls.select("url").mapInArrow(places, "block long, key string").groupBy("block").agg(F.collect_set("key").alias("keys"))
        blocks = self.spark.read.schema("block long, lines binary").parquet(f"{self.path}/blocks")
        return blocks.join(asked, "block").select("lines", "keys").mapInArrow(lines, _CAPTURE)

    def captures(self, url: str) -> list[dict]:
        """All captures of a URL, by id."""
        found = self.lookup(self.spark.createDataFrame([(url,)], "url string"))
        return [r.asDict() for r in found.orderBy("page_id").collect()]

    def record(self, capture: dict) -> bytes:
        """The record of a capture, read as a byte range of its archive."""
        jvm = self.spark.sparkContext._jvm
        file = jvm.org.apache.hadoop.fs.Path(capture["file"])
        stream = file.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(file)
        try:
            stream.seek(capture["offset"])
            return bytes(stream.readNBytes(capture["length"]))
        finally:
            stream.close()


def archived(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives and an index in the new folder ``path``, and look all their captures up again."""
    spark = pages.sparkSession
    write_archives(pages, f"{path}/archives")
    write_index(staged(read_captures(spark, f"{path}/archives"), "captures"), f"{path}/index")
    found = CaptureIndex(spark, f"{path}/index").lookup(pages)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "file", "offset", "length")
