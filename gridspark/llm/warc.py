"""WARC archives of web pages, written and read through an index.

Writing returns one index row per record: file, offset, length, URL and payload digest.
Reading starts from any selection of index rows, sorts them by file and offset, and fetches
neighbouring records with one byte-range read.  Every record is its own gzip member, as
WARC readers expect.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.tables import read_table, stored
from gridspark.session import new_job_folder

REVISIT_FROM_BYTES = 1000
READ_GAP_BYTES = 1 << 16
READ_BYTES = 8 << 20
TASK_BYTES = 32 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = ("page_id long, url string, digest string, record_type string, file string, "
                "offset long, length long")
RECORD_SCHEMA = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long")


def encode_record(page_id: str, url: str | None, payload: bytes, digest: str, size: int,
                  refers_to: str | None, date: str) -> bytes:
    """One gzip member.  A revisit keeps the HTTP header of the full payload, not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """WARC header fields, the payload size that the HTTP header states, and the payload."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def _page_id(record_id: str) -> int | None:
    """The page id in a record id, null for a page without one."""
    number = record_id[len("<urn:page:"):-1]
    return int(number) if number else None


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Rows under the names of ``schema``; whole numbers stay exact beside nulls."""
    types = dict(field.split() for field in schema.split(", "))
    return (pd.DataFrame(rows, columns=list(types), dtype=object)
            .astype({name: "Int64" for name, kind in types.items() if kind == "long"}))


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``); returns the index.

    Of pages with equal payloads of at least 1000 bytes the largest ``page_id`` holds the
    payload and the others refer to it; where none has an id, all hold it.  A null page has an
    empty payload, a null URL an empty one.  A repeated task writes a new file; only files in the index count.
    """
    marked = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.encode("html", "utf-8")))
    originals = (marked.where(F.octet_length("html") >= REVISIT_FROM_BYTES).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz"
        offset = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html, digest, original in batch.itertuples(index=False):
                    payload = html.encode()
                    revisit = original is not None and original != page_id
                    record = encode_record(page_id, url, payload, digest, len(payload),
                                           original if revisit else None, date)
                    out.write(record)
                    rows.append((int(page_id) if page_id else None, url, digest, "revisit" if revisit else "response", name,
                                 offset, len(record)))
                    offset += len(record)
                yield _frame(rows, INDEX_SCHEMA)

    # Ids travel as text: pandas would turn numbers with nulls among them into floats.
    return stored(marked.join(originals, "digest", "left")
                  .select(F.coalesce(F.col("page_id").cast("string"), F.lit("")), "url", "html", "digest",
                          F.col("original").cast("string"))
                  .mapInPandas(write, INDEX_SCHEMA), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` selects, with sizes and digests of their full payloads.

    Digests of stored payloads are computed again from the bytes that were read.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = []
            for name, records in batch.sort_values(["file", "offset"]).groupby("file"):
                with store.open_input_file(f"{root}/{name}") as source:
                    start, data = 0, b""
                    ends = (records["offset"] + records["length"]).tolist()
                    for i, (offset, length) in enumerate(zip(records["offset"], records["length"])):
                        if offset + length > start + len(data):
                            last = i
                            while (last + 1 < len(ends) and ends[last + 1] - offset <= READ_BYTES
                                   and records["offset"].iloc[last + 1] - ends[last] <= READ_GAP_BYTES):
                                last += 1
                            start, data = offset, source.read_at(ends[last] - offset, offset)
                        fields, size, payload = decode_record(data[offset - start:offset - start + length])
                        revisit = fields["WARC-Type"] == "revisit"
                        rows.append((
                            _page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"],
                            None if revisit else payload, size if revisit else len(payload),
                            fields["WARC-Payload-Digest"][len("sha1:"):] if revisit
                            else hashlib.sha1(payload).hexdigest(), fields["WARC-Type"],
                            _page_id(fields["WARC-Refers-To"]) if revisit else None))
            yield _frame(rows, RECORD_SCHEMA)

    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(8, total // TASK_BYTES)
    return (index.repartitionByRange(tasks, "file", "offset").select("file", "offset", "length")
            .mapInPandas(fetch, RECORD_SCHEMA))


def archived_pages(spark: SparkSession, data_root: str) -> DataFrame:
    """Archive all stored pages, then read every record back."""
    folder = new_job_folder(spark, "warc")
    index = write_archives(read_table(spark, data_root, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest",
                                              "record_type", "refers_to")
