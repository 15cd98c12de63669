"""Web pages as WARC archives: sorted, deduplicated, and the same bytes on every run."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.llm.shared_files import Draft, open_store
from planforge.session import shared_dir

# A file is closed once it has so many compressed bytes.
FILE_BYTES = 64 << 20
# Pages equal to another one are stored without their payload from this size on.
REVISIT_BYTES = 1000
# Up to so many repeated payloads (about 20 MB) are sent to the pages; with more, the pages are shuffled to them.
SENT_DIGESTS = 200_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: dict, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names another page with that payload."""
    payload = page["payload"] or b""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["payload_digest"])).decode(),
        "Content-Type": "application/http;msgtype=response",
        "X-Page-ID": page["page_id"],
    }
    if page["refers_to"] is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _record_id(page["refers_to"]), "X-Refers-To-Page-ID": page["refers_to"]}
    fields |= {"WARC-Block-Digest": _sha1(block), "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def write_archives(
    pages: DataFrame, folder: str, date: str, page_id: str = "page_id", url: str = "url", html: str = "html", file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write a record for every row of ``pages``, in order of ``page_id``; return the manifest.

    The payload is the page in UTF-8, nothing for null.  Of equal payloads of
    at least ``REVISIT_BYTES``, the one with the largest id is stored and the
    others refer to it; rows that share that id are all stored.  The manifest,
    ``folder/manifest``, is written last: only files that it names count.
    """
    shared_dir(pages.sparkSession)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")}
    )
    repeated = (
        rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1").drop("copies").checkpoint()
    )
    if repeated.count() <= SENT_DIGESTS:
        repeated = F.broadcast(repeated)
    refers_to = F.when(~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored"))
    rows = rows.join(repeated, "payload_digest", "left").withColumn("refers_to", refers_to).drop("stored")
    rows = rows.withColumn("payload", F.expr("if(refers_to is null, payload, null)"))  # revisits travel light
    ordered = rows.repartitionByRange("page_id").sortWithinPartitions("page_id", "url", "payload_digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        part = TaskContext.get().partitionId()
        file, count, written = None, 0, []

        def close() -> None:
            file.commit()
            written.append({"file": name, "records": count, "bytes": file.size})

        for batch in batches:
            for page in batch.to_pylist():
                if file is None:
                    name, count = f"{part:06d}-{len(written):04d}.warc.gz", 0
                    file = Draft(store, path, name)
                file.write(gzip.compress(record(page, date), 6, mtime=0))
                count += 1
                if file.size >= file_bytes:
                    close()
                    file = None
        if file is not None:
            close()
        yield pa.RecordBatch.from_pylist(written, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    ordered.mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of all records.

    Stored payloads are measured and hashed anew; those of revisits are as
    their records say.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        number = lambda x: None if x is None else int(x)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows = []
            with store.open_input_file(f"{path}/{name}") as raw, gzip.open(raw) as archive:
                for fields, block in records(archive):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    if fields["WARC-Type"] == "response":
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    else:
                        size = int(head.rpartition(b"Content-Length: ")[2])
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((number(fields.get("X-Page-ID")), size, digest, fields["WARC-Type"], number(fields.get("X-Refers-To-Page-ID"))))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = manifest.select("file").repartition(max(1, manifest.count()), "file")
    return files.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
