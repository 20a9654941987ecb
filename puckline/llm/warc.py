"""Write web pages to sharded WARC archives and read them back.

The same pages give the same archives, however Spark runs the job: pages are
dealt to shards by ranges of their ids, cut at every so many bytes of all
pages before, and sorted within them. A file ends when its compressed size
passes a bound. Record ids and digests are computed
anew from the content. A task writes each file under a temporary name and
moves it to its own when it is whole; a file counts only once the manifest,
written last, lists it. So a task that runs twice, or dies, leaves nothing
that a reader would see.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puckline.sources.tables import materialize, read_table, work_dir

LEAST_SHARED = 1_000
"""Payload bytes from which a repeated payload is stored once."""
FILE_BYTES = 32 << 20
SHARD_BYTES = 64 << 20
BROADCAST_ROWS = 500_000
WRITTEN = "file string, records long, bytes long, sha1 string"
SPACE = uuid.UUID("6f1c8f3e-5f0e-5a52-9d6a-3f5c0d1f7a11")


def _record_id(page_id, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(SPACE, f'{page_id} {digest}')}>"


def record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One compressed record: the page, or a note that ``refers_to`` has the same payload."""
    digest = hashlib.sha1(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    named = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Page-ID": "" if page_id is None else str(page_id),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        named |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(refers_to, digest),
            "Refers-To-Page-ID": str(refers_to),
        }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, file_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, at, shard, number, records, size, digest = None, "", None, 0, 0, 0, None

        def close() -> pa.RecordBatch:
            out.close()
            name = f"pages-{shard:06d}-{number:04d}.warc.gz"
            store.move(at, f"{root}/{name}")
            return pa.RecordBatch.from_pylist([{"file": name, "records": records, "bytes": size, "sha1": digest.hexdigest()}])

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("shard", "page_id", "url", "html", "refers_to"))):
                own, page_id, url, html, refers_to = (x.as_py() for x in row)
                if out and (own != shard or size >= file_bytes):
                    yield close()
                    out, number = None, number + 1 if own == shard else 0
                if not out:
                    shard, records, size, digest = own, 0, 0, hashlib.sha1()
                    at = f"{root}/{uuid.uuid4().hex}.tmp"
                    out = store.open_output_stream(at)
                packed = record(page_id, url, (html or "").encode(), refers_to, date)
                out.write(packed)
                digest.update(packed)
                records, size = records + 1, size + len(packed)
        if out:
            yield close()

    return run


def _first_ids(sizes: DataFrame, shard_bytes: int, folder: str) -> DataFrame:
    """The smallest page id of each shard, from ``page_id, size``.

    Sums run within ranges of ids and start from the total of all ranges
    before, so the cuts don't depend on where Spark ends a range.
    """
    by_id = sizes.filter("page_id is not null").groupBy("page_id").agg(F.sum("size").alias("size"))
    ranges = materialize(by_id.repartitionByRange("page_id").withColumn("part", F.spark_partition_id()), f"{folder}/_sizes")
    before = (Window.unboundedPreceding, -1)
    # one row for each range
    totals = ranges.groupBy("part").agg(F.sum("size").alias("total"))
    offsets = totals.select("part", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("offset"))
    inside = F.coalesce(F.sum("size").over(Window.partitionBy("part").orderBy("page_id").rowsBetween(*before)), F.lit(0))
    placed = ranges.withColumn("inside", inside).join(F.broadcast(offsets), "part")
    shard = F.floor((F.col("offset") + F.col("inside")) / shard_bytes)
    return materialize(placed.groupBy(shard.alias("shard")).agg(F.min("page_id").alias("first")).coalesce(1), f"{folder}/_shards")


def _shard_of(page_id: str, folder: str) -> Column:
    """The shard of each page. Tasks read the first ids, eight bytes a shard, from ``folder``."""

    @F.arrow_udf("long")
    def shard(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        store, root = fs.FileSystem.from_uri(f"{folder}/_shards")
        firsts = np.sort(pq.read_table(root, filesystem=store, columns=["first"]).column("first").to_numpy())
        for ids in batches:
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            yield pa.array(np.searchsorted(firsts, ids.fill_null(0).to_numpy(), "right") - 1, pa.int64(), mask=~known)

    return shard(page_id)


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to archives in ``folder``, a
    path or address that all tasks reach, and return the manifest: file,
    records, bytes and SHA-1 of each.

    The payload is the html in UTF-8; a null one is empty. Of pages with equal
    payloads of at least ``LEAST_SHARED`` bytes, the one with the largest id
    holds the payload and the others refer to it. Pages without an id always
    hold theirs. Ids may repeat. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    small = pages.select("page_id", F.sha1(payload).alias("payload"), F.octet_length(payload).cast("long").alias("size"))
    shards = max(_first_ids(small, shard_bytes, folder).count(), 1)
    shared = small.filter((F.col("size") >= LEAST_SHARED) & F.col("page_id").isNotNull())
    keepers = materialize(shared.groupBy("payload").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).filter("n > 1").drop("n"), f"{folder}/_shared")
    # pages without an id are spread over all shards
    shard = F.coalesce(_shard_of("page_id", folder), F.pmod(F.xxhash64("url", "html"), F.lit(shards)))
    keyed = pages.select("page_id", "url", "html", F.sha1(payload).alias("payload"), shard.alias("shard"))
    few = keepers.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    other = F.col("page_id") != F.col("keeper")
    with_keeper = keyed.join(F.broadcast(keepers) if few else keepers, "payload", "left").withColumn("refers_to", F.when(other, F.col("keeper")))
    written = (
        with_keeper.select("shard", "page_id", "url", "html", "refers_to")
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "page_id", "url", F.hash("html"))
        .mapInArrow(_write(folder, file_bytes, date), WRITTEN)
    )
    return materialize(written, f"{folder}/_manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive, one at a time."""
    rest = b""
    while rest or (rest := stream.read(1 << 20)):
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not rest and not (rest := stream.read(1 << 20)):
                raise ValueError("the archive ends inside a record")
            parts.append(unpack.decompress(rest))
            rest = unpack.unused_data if unpack.eof else b""
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield named, block[: int(named["Content-Length"])]


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        number = lambda x: int(x) if x else None
        for name in (x for batch in batches for x in batch.column("file").to_pylist()):
            held = []
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for named, block in records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(named["WARC-Payload-Digest"][5:]).hex()
                    whole = named["WARC-Type"] == "response"
                    if whole and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: the payload of page {named['Page-ID']} doesn't match its digest")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    held.append((number(named["Page-ID"]), named["WARC-Target-URI"], named["WARC-Type"], length, digest, number(named.get("Refers-To-Page-ID")), payload if whole else None))
                    if len(held) == 200:
                        yield _batch(held)
                        held = []
            if held:
                yield _batch(held)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the archives that a manifest lists, payloads included
    (null for those that refer to another page). Damaged payloads raise an error."""
    files = manifest.select("file")
    return files.repartition(max(files.count(), 1), "file").mapInArrow(
        _read(folder), "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    )


def archive_table(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, read back from the archives written for it."""
    folder = work_dir(spark, "warc")
    manifest = write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
