"""Web archives written in deterministic shards and read back.

Records are range-sorted by key and cut into parts at fixed positions in that
order, so equal input gives equal files, whatever the session's settings.  Each part
is written into gzip-compressed archives, one member per record, and a
new file starts once the compressed size reaches the limit.  A file is
written under a temporary name and renamed when it is complete; it counts only
once the manifest lists it, and the manifest is committed after all tasks are
done.  A repeated task writes the same bytes under the same name.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import broadcast_if_small, read_table
from starforge.operators.keys import rank_key
from starforge.sources.storage import workspace

FILE_BYTES = 128 << 20
PART_BYTES = 64 << 20
REVISIT_BYTES = 100
_DATE = "2000-01-01T00:00:00Z"
_MANIFEST = "file string, records long, bytes long, first_key long, last_key long"
_RECORDS = "key long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, as tasks see it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Rows (key, url, payload, size, digest, refers_to): repeated payloads refer to their smallest key.

    ``pages`` has key, url and payload.  Payloads under ``least_bytes`` are
    always kept.  A row that refers to another one carries no payload, so copies
    are neither shuffled nor stored again.
    """
    payload = F.coalesce("payload", F.lit(""))
    sized = pages.select("key", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("size"),
                         F.sha2(payload.cast("binary"), 256).alias("digest"))
    repeated = (sized.where(F.col("size") >= least_bytes).groupBy("digest")
                .agg(F.min("key").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(F.col("key") != F.col("original"), F.col("original"))
    return (sized.join(broadcast_if_small(repeated), "digest", "left").withColumn("refers_to", refers_to)
            .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
            .select("key", "url", "payload", "size", "digest", "refers_to"))


def _record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {_DATE}",
             *(f"{name}: {value}" for name, value in headers.items() if value is not None),
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _record_id(key) -> str:
    return f"<urn:record:{'' if pd.isna(key) else int(key)}>"


def _page_record(key, url, payload, size: int, digest: str, refers_to) -> bytes:
    """A response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = not pd.isna(refers_to)
    # White space and control characters in a url would break the header apart.
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url) if url else None
    return _record("revisit" if revisit else "response", {
        "WARC-Record-ID": _record_id(key), "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _record_id(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }, http if revisit else http + payload.encode("utf-8", "replace"))


def part_starts(pages: DataFrame, part_bytes: int) -> np.ndarray:
    """The keys at which parts start, so that each holds about ``part_bytes`` of payload.

    Only keys are ranked, and one key per part reaches the driver.
    """
    rows, size = pages.agg(F.count("key"), F.sum(F.octet_length("payload"))).first()
    each = max(1, rows * part_bytes // max(size or 0, 1))
    if rows <= each:
        return np.zeros(0, dtype=np.int64)
    ranked, _ = rank_key(pages.select("key").where("key IS NOT NULL"), ["key"], "position")
    starts = ranked.where((F.col("position") > 1) & (F.col("position") % each == 1 % each)).select("key").collect()
    return np.unique(np.array([r["key"] for r in starts], dtype=np.int64))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, part_bytes: int = PART_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (key, url, payload) and return the committed manifest.

    Null payloads are empty; rows without a key have an empty record id and come
    first; rows that share a key each get a record, in one part; an empty table
    gives an empty manifest.  Other columns are ignored.
    """
    starts = part_starts(pages, part_bytes)

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, keys.to_numpy(), side="right"), dtype="int32")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _file_system(f"{folder}/archives")
        store.create_dir(base, recursive=True)
        part, files, out = -1, 0, None

        def close() -> pd.DataFrame:
            out.close()
            store.move(temporary, f"{base}/{name}")
            return pd.DataFrame([(name, records, size, *keys)], columns=["file", "records", "bytes", "first_key", "last_key"])

        for batch in batches:
            for at, *row in batch.itertuples(index=False, name=None):
                if at != part:
                    if out is not None:
                        yield close()
                    part, files, out = at, 0, None
                if out is None:
                    name = f"part-{part:05d}-{files:05d}.warc.gz"
                    temporary = f"{base}/.{name}.{uuid.uuid4().hex}"
                    out, records, keys = store.open_output_stream(temporary, compression=None), 0, [row[0], row[0]]
                    info = _record("warcinfo", {"WARC-Record-ID": f"<urn:file:{name}>", "WARC-Filename": name,
                                                "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
                    out.write(info)
                    size, files = len(info), files + 1
                member = _page_record(*row)
                out.write(member)
                size, records, keys[1] = size + len(member), records + 1, row[0]
                if size >= file_bytes:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    placed = with_revisits(pages).withColumn("part", part_of(F.coalesce("key", F.lit(-(1 << 63)))))
    ordered = (placed.repartitionById(len(starts) + 1, "part").sortWithinPartitions("key", "digest", "url")
               .select("part", "key", "url", "payload", "size", "digest", "refers_to"))
    ordered.mapInPandas(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def _read_file(store: fs.FileSystem, path: str) -> Iterator[tuple]:
    with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as f:
        while line := f.readline():
            headers = {}
            while (line := f.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = f.read(int(headers["Content-Length"]))
            f.read(4)
            if headers["WARC-Type"] == "warcinfo":
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
            if headers["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"{path}: the payload of {headers['WARC-Record-ID']} does not match its digest")
            size = int(http.rpartition(b"Content-Length: ")[2])
            key, refers_to = (headers.get(h, "").removeprefix("<urn:record:").rstrip(">") or None
                              for h in ("WARC-Record-ID", "WARC-Refers-To"))
            yield key and int(key), size, digest, headers["WARC-Type"], refers_to and int(refers_to)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the manifest's files: key, payload size and digest, type and what they refer to.

    Payloads are checked against their digests.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _file_system(f"{folder}/archives")
        for batch in batches:
            for name in batch["file"]:
                rows = pd.DataFrame(_read_file(store, f"{base}/{name}"), columns=[
                    "key", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield rows.astype({"key": "Int64", "refers_to": "Int64"})

    width = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("file").repartition(width).mapInPandas(read, _RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new workspace folder and report each record as read back."""
    out = workspace(spark, "archives", uuid.uuid4().hex)
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("key"), "url", F.col("html").alias("payload"))
    return read_archives(write_archives(pages, out), out).withColumnRenamed("key", "page_id")
