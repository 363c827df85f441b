"""Write web pages as WARC archives, and read them back.

Records are sorted by page and dealt to shards of about equal size by exact
running totals, so the same pages always give the same files. What a record needs
to know of other pages is found on narrow rows first; these meet the pages in the
one shuffle that brings each page to its shard. A shard is a run of
gzip members, one a record, and starts a new file when the compressed size passes
a limit. Tasks write under temporary names; only once all have finished are the
files that the successful attempts reported renamed, and last a manifest lists
them. A folder without a manifest is no archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiltie.plans.sequences import running_totals
from kiltie.session import saved, ship_package

#: Payloads shorter than this are always stored whole.
LEAST_SHARED = 100
#: Shards an archive has at most; larger ones hold more.
MOST_SHARDS = 100_000
ROWS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                  ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                  ("html", pa.string())])


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def make_record(page: dict, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit of an equal one."""
    revisit = page["refers_to"] is not None
    body = b"" if revisit else (page["html"] or "").encode()
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    target = "".join((page["url"] or "urn:page:" + str(page["page_id"])).split())
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {_record_id(page['page_id'])}", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha256:{digest}", f"Page-Id: {page['page_id']}",
             f"Page-Payload-Length: {page['payload_bytes']}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_id(page['refers_to'])}", f"Refers-To-Page: {page['refers_to']}"]
    lines.append(f"Content-Length: {len(http) + len(body)}")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n", 4, mtime=0)


def _write(folder: str, roll: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        attempt, shard, number, out, size, records = uuid.uuid4().hex, None, 0, None, 0, 0
        done = []

        def close() -> None:
            if out:
                out.close()
                done.append({"shard": shard, "number": number, "temporary": name, "bytes": size, "records": records})
        about = None
        for batch in batches:
            for page in batch.to_pylist():
                if page["payload_digest"]:
                    about = page
                    continue
                page = about | {"url": page["url"], "html": page["html"]}
                if out is None or page["shard"] != shard or size >= roll:
                    close()
                    number = number + 1 if page["shard"] == shard else 0
                    shard, size, records = page["shard"], 0, 0
                    name = f"part-{shard:06d}-{number:04d}.{attempt}.tmp"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = make_record(page, date)
                out.write(record)
                size, records = size + len(record), records + 1
        close()
        yield pa.RecordBatch.from_pylist(done, schema=pa.schema([
            ("shard", pa.int64()), ("number", pa.int64()), ("temporary", pa.string()), ("bytes", pa.int64()),
            ("records", pa.int64())]))
    return write


def describe(pages: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest and refers_to: the smallest page with an equal payload, if another.

    Payloads under LEAST_SHARED bytes refer to none. NULL html is an empty payload.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.octet_length(html).cast("long").alias("payload_bytes"),
                        F.sha2(html, 256).alias("payload_digest"))
    first = rows.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest").agg(
        F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(first, "payload_digest", "left").select(
        "page_id", "payload_bytes", "payload_digest",
        F.when(F.col("first_page") != F.col("page_id"), F.col("first_page")).alias("refers_to"))


def shard_borders(about: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first page_id of each shard: a new one starts about every `shard_bytes` of stored payload."""
    stored = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0) + 500
    sizes = about.select(F.lit(0).alias("archive"), "page_id", stored.alias("size"))
    shard_bytes = max(shard_bytes, (sizes.agg(F.sum("size")).first()[0] or 0) // MOST_SHARDS + 1)
    placed = running_totals(sizes, "archive", ["page_id"], ["size"])
    first = placed.groupBy(F.floor(F.col("before_size") / shard_bytes)).agg(F.min("page_id").alias("page_id"))
    return np.sort(first.select("page_id").toArrow().column(0).to_numpy())


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = 16 << 20, roll: int = 256 << 20,
                  date: str = "2000-01-01T00:00:00Z") -> None:
    """Write page_id, url and html as WARC files below the new `folder`, a URI that all machines reach.

    `page_id` must be unique and not NULL. A shard holds about `shard_bytes` of
    payload; a file ends once its compressed size reaches `roll`. `date` is every
    record's date, as pages carry none.
    """
    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", "html")
    about = saved(describe(pages), "payloads")
    borders = shard_borders(about, shard_bytes)

    @F.arrow_udf(T.LongType())
    def shard(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, ids.to_numpy(), "right") - 1)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = about.unionByName(pages, allowMissingColumns=True).withColumn("shard", shard("page_id"))
    files = rows.repartitionById(max(1, len(borders)), F.col("shard").cast("int")).sortWithinPartitions(
        "page_id", F.col("payload_digest").isNull()).mapInArrow(
        _write(folder, roll, date), "shard long, number long, temporary string, bytes long, records long").collect()
    listed = []
    for file in sorted(files):
        name = f"part-{file.shard:06d}-{file.number:04d}.warc.gz"
        store.move(f"{root}/{file.temporary}", f"{root}/{name}")
        listed.append({"name": name, "bytes": file.bytes, "records": file.records})
    with store.open_output_stream(f"{root}/manifest.tmp") as out:
        out.write(json.dumps({"files": listed}, indent=1).encode())
    store.move(f"{root}/manifest.tmp", f"{root}/manifest.json")


def records(stream: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of a compressed WARC file."""
    with gzip.open(stream) as lines:
        while lines.readline():
            headers = {}
            while (line := lines.readline().strip()):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            body = lines.read(int(headers["Content-Length"]))
            lines.read(4)
            yield headers, body.partition(b"\r\n\r\n")[2]


def _read(folder: str, with_html: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("name").to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for headers, payload in records(stream):
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].partition(":")[2])
                    revisit = headers["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha256(payload).digest() != digest:
                        raise ValueError(f"payload of {headers['WARC-Record-ID']} in {name} is damaged")
                    rows.append({
                        "page_id": int(headers["Page-Id"]), "url": headers["WARC-Target-URI"],
                        "payload_bytes": int(headers["Page-Payload-Length"]) if revisit else len(payload),
                        "payload_digest": digest.hex(), "record_type": headers["WARC-Type"],
                        "refers_to": int(headers["Refers-To-Page"]) if revisit else None,
                        "html": payload.decode() if with_html and not revisit else None})
                    size += len(payload)
                    if size > 8 << 20 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=ROWS)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=ROWS)
    return read


def read_archive(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    """One row per record of the archive in `folder`, with its digest checked.

    html is NULL for revisits, whose payload is that of page `refers_to`, and for
    all records if `with_html` is false.
    """
    ship_package(spark)
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/manifest.json") as manifest:
        names = [(f["name"],) for f in json.loads(manifest.read())["files"]]
    return spark.createDataFrame(names, "name string").repartition(max(1, len(names))).mapInArrow(
        _read(folder, with_html), "page_id long, url string, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long, html string")
