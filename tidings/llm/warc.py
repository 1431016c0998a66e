"""WARC archives with an index: write records and their byte ranges, then read back selected ones.

Every task writes one archive of its own, one gzip member per record, and returns an index row
per record (file, offset, length, URL, digest). Reading starts from the index: the byte ranges of
the selected records are sorted per archive and close ones are fetched together.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import stored
from tidings.session import fresh_dir

INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def store_uri(folder: str) -> str:
    """``folder`` under the name that pyarrow knows its store by: Hadoop's ``s3a`` and ``s3n`` are its ``s3``.

    Credentials then come from the environment or the machine's role, not from Hadoop's settings.
    """
    scheme, sep, path = folder.partition("://")
    return f"s3://{path}" if sep and scheme.lower() in ("s3a", "s3n") else folder


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves the payload to the record it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_uri(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Refers-To: {_uri(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The fields of one uncompressed record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda uri: int(uri[10:-1]) if uri and len(uri) > 11 else None
    revisit, url = fields["WARC-Type"] == "revisit", fields.get("WARC-Target-URI")
    size = int(http.decode().rpartition("Content-Length: ")[2].split("\r\n")[0])
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload_bytes": size if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per row to ``<folder>/*.warc.gz`` and return the index, itself stored.

    Of rows with equal payloads of at least ``min_revisit_bytes`` the one with the smallest id is
    a response (each of them, if that id repeats) and the others revisit it. Null html is an
    empty payload; null ids and urls stay null; an empty table gives an empty index; other
    columns are ignored. A task that runs again writes a new file, and only files of finished
    tasks are in the index. ``folder`` must be shared by all executors.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    keys = rows.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "digest")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()
    revisits = revisits.select(F.col("page_id").alias("r_id"), F.col("digest").alias("r_digest"), "refers_to", F.lit(True).alias("revisit"))
    rows = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("r_id")) & (F.col("digest") == F.col("r_digest")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(store_uri(folder))
        fs.create_dir(root, recursive=True)
        name, out, at = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", None, 0
        try:
            for batch in batches:
                index = []
                for r in batch.to_pylist():
                    out = out or fs.open_output_stream(f"{root}/{name}", compression=None)
                    raw = gzip.compress(record(r["page_id"], r["url"], r["html"].encode(), r["digest"], r["refers_to"], bool(r["revisit"])), 4, mtime=0)
                    out.write(raw)
                    index.append((r["page_id"], r["url"], r["digest"], "revisit" if r["revisit"] else "response", name, at, len(raw)))
                    at += len(raw)
                if index:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), types)], names=names)
        finally:
            if out:
                out.close()

    names = [c.split()[0] for c in INDEX.split(", ")]
    types = [pa.int64() if c.endswith("long") else pa.string() for c in INDEX.split(", ")]
    return stored(rows.select("page_id", "url", "html", "digest", "refers_to", "revisit").mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str, with_payload: bool = True, chunk_bytes: int = 8 << 20, max_gap: int = 64 << 10) -> DataFrame:
    """The records that the rows of ``index`` name, parsed: ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload``.

    The digest and size of a response are taken from the payload read, those of a revisit from
    its headers; a revisit has a null payload. Ranges of one archive with at most ``max_gap``
    bytes between them are one read, and a read starts within one stretch of ``chunk_bytes``.
    """
    chunks = index.groupBy("file", F.floor(F.col("offset") / chunk_bytes).alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("ranges"))
    schema = RECORDS if with_payload else RECORDS.rpartition(",")[0]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(store_uri(folder))
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(f"{root}/{row['file']}") as archive:
                    for group in coalesce([(r["offset"], r["length"]) for r in row["ranges"]], max_gap):
                        start, (last, length) = group[0][0], group[-1]
                        raw = archive.read_at(last + length - start, start)
                        found = [parse(gzip.decompress(raw[o - start : o - start + n])) for o, n in group]
                        yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], t) for c, t in fields], names=[c for c, _ in fields])

    return chunks.select("file", "ranges").mapInArrow(read, schema)


def coalesce(ranges: list[tuple[int, int]], max_gap: int) -> list[list[tuple[int, int]]]:
    """Sorted ``(offset, length)`` ranges in groups with at most ``max_gap`` bytes between neighbours."""
    groups: list[list[tuple[int, int]]] = []
    for offset, length in ranges:
        if groups and offset - sum(groups[-1][-1]) <= max_gap:
            groups[-1].append((offset, length))
        else:
            groups.append([(offset, length)])
    return groups


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new shared folder, then read every record back through the index."""
    folder = fresh_dir(pages.sparkSession, "warc")
    return read_records(write_archives(pages, folder), folder, with_payload=False)
