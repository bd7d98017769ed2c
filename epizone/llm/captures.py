"""Web pages in WARC archives, found again through a two-level index of their addresses.

Captures are sorted by their address with the host's name reversed, so that pages of one site
lie together, and written in compressed blocks.  A sparse directory has only each block's first
address and its place.  A lookup searches the directory by bisection, reads and searches the
blocks that can hold the address, and then reads just the captures' own ranges of the archives.

A payload that another capture also has is stored once; the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone.llm import text
from epizone.llm.runtime import read_table, stored
from epizone.operators.joins import checked_broadcast
from epizone.session import fresh_dir

#: An archive is closed, and the next one begun, beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Captures in one block of the index.
BLOCK_CAPTURES = 3000
#: Compressed captures that one task reads.
TASK_BYTES = 32 << 20
#: Neighbouring ranges of an archive are read together up to this size.
READ_BYTES = 1 << 20

_DATE = "2024-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("address string, record_id string, record_type string, archive string, "
           "offset long, length long")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if "://" not in path:
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def address(url: Column | str) -> Column:
    """A URL as ``com,example,www)/path?query``: host reversed, without scheme and fragment.

    The host is written small and usual ports are left out.  Null is like an empty URL.
    """
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    bare = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_extract(bare, r"^(?:[^/?@]*@)?([^/?]*)", 1)
    host = F.regexp_replace(F.lower(host), r":(80|443)?$", "")
    tail = F.regexp_extract(bare, r"(?s)^[^/?]*(.*)$", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.when(tail.startswith("/"), "").otherwise("/"), tail)


def _record(url: str | None, page_id, payload: bytes, digest: str, refers_to) -> bytes:
    """One capture as a compressed WARC record; a revisit leaves the payload out."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", _DATE),
              # Line breaks would end the field.
              ("WARC-Target-URI", "".join((url or "").splitlines())),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _REVISIT)]
        payload = b""
    fields.append(("Content-Length", str(len(head) + len(payload))))
    start = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(b"".join([start.encode(), head, payload, b"\r\n\r\n"]), 6, mtime=0)


def _parsed(data: bytes) -> dict:
    """The fields of a WARC record and of the HTTP response in it, and its payload."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    sizes = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return fields | {"payload": payload, "payload_bytes": int(sizes["Content-Length"])}


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> str:
    """Write ``pages`` (``page_id, url, html``) as WARC archives under ``path``, with their index.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` is stored, and the others refer to it.  A null ``html`` is an empty payload.
    Rows without ``page_id`` refer to the stored one, if any has an id; rows that repeat its id
    are stored again.  Other columns are ignored.  A task that runs twice leaves an archive
    that the index doesn't name.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    own = pages.select("page_id", "url", payload.alias("payload"), address("url").alias("address"),
                       F.unhex(F.sha1(payload)).alias("digest"))
    copies = stored(own.where(F.length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where(
        "n > 1 and latest is not null"), "copied-payloads")
    # The whole pages only move where too many payloads have copies.
    linked = own.join(checked_broadcast(copies), "digest", "left").select(
        "page_id", "url", "address", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest")).alias("refers_to"))
    folder = f"{path}/archives"

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        files.create_dir(base)
        out, name, at = None, "", 0
        for batch in text.slices(batches, "payload"):
            rows = []
            for row in batch.to_pylist():
                if out is None or at > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                record = _record(row["url"], row["page_id"], row["payload"],
                                 base64.b32encode(row["digest"]).decode(), row["refers_to"])
                out.write(record)
                rows.append((row["address"], f"<urn:page:{row['page_id']}>",
                             "response" if row["refers_to"] is None else "revisit",
                             name, at, len(record)))
                at += len(record)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], _names(CAPTURE))
        if out:
            out.close()

    write_index(stored(linked.mapInArrow(archive, CAPTURE), "captures"), path)
    return path


def _names(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


def write_index(captures: DataFrame, path: str) -> None:
    """Sort captures by address into compressed blocks and write their sparse directory.

    Ranges of addresses are cut by the record's id too, so one busy address is no single task.
    """
    folder = f"{path}/index"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        files.create_dir(base)
        name, at, rows, found, out = f"{uuid.uuid4().hex}.gz", 0, [], [], None

        def close_block():
            nonlocal at, rows, out
            out = out or files.open_output_stream(f"{base}/{name}", compression=None)
            data = gzip.compress("\n".join(map(json.dumps, rows)).encode(), 6, mtime=0)
            out.write(data)
            found.append((rows[0][0], rows[-1][0], name, at, len(data)))
            at, rows = at + len(data), []

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(row)
                if len(rows) == BLOCK_CAPTURES:
                    close_block()
        if rows:
            close_block()
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*found)], ["first", "last", "file", "offset", "length"])

    captures.repartitionByRange("address", "record_id").sortWithinPartitions(
        "address", "record_id").mapInArrow(
        blocks, "first string, last string, file string, offset long, length long").write.parquet(
        f"{path}/directory")


def lookup(spark: SparkSession, path: str, urls: DataFrame) -> DataFrame:
    """The captures of every distinct ``url``: address, record, and its place in the archives.

    Addresses and the directory's entries meet by index file.  Only the files' first and last
    addresses go to every task, as many as the index had ranges.
    """
    directory = spark.read.parquet(f"{path}/directory")
    files = sorted(map(tuple, directory.groupBy("file").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).select(
        "first", "last", "file").collect()))
    shared = spark.sparkContext.broadcast(files)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, lasts, names = (list(x) for x in zip(*shared.value)) if shared.value else ([], [], [])
        for batch in batches:
            found = [(own, names[k]) for own in batch.column(0).to_pylist()
                     for k in range(bisect_left(lasts, own), bisect_right(firsts, own))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.string()),
                 pa.array([f for _, f in found], pa.string())], ["address", "file"])

    def find(wanted: pa.Table, entries: pa.Table) -> pa.Table:
        found: list = []
        if wanted.num_rows:
            place, base = open_folder(f"{path}/index")
            entries = entries.sort_by("offset").to_pylist()
            firsts, lasts = [e["first"] for e in entries], [e["last"] for e in entries]
            addresses = set(wanted.column("address").to_pylist())
            touched = {k for own in addresses
                       for k in range(bisect_left(lasts, own), bisect_right(firsts, own))}
            if touched:
                with place.open_input_file(f"{base}/{entries[0]['file']}") as file:
                    for k in sorted(touched):
                        data = file.read_at(entries[k]["length"], entries[k]["offset"])
                        found += [row for row in map(json.loads, gzip.decompress(data).split(b"\n"))
                                  if row[0] in addresses]
        columns = zip(*found) if found else [[]] * 6
        kinds = [pa.string()] * 4 + [pa.int64()] * 2
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=_names(CAPTURE))

    wanted = urls.select(address("url").alias("address")).distinct().mapInArrow(
        send, "address string, file string")
    return wanted.groupBy("file").cogroup(directory.groupBy("file")).applyInArrow(find, CAPTURE)


def read_captures(spark: SparkSession, path: str, found: DataFrame) -> DataFrame:
    """Every capture of :func:`lookup` read from its archive, and checked against its digest.

    Returns ``record_id, url, record_type, payload_bytes, payload_digest, refers_to, payload``;
    a revisit has no ``payload`` of its own.  Neighbouring captures are read together.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, base = open_folder(f"{path}/archives")
        name, file = None, None
        for batch in batches:
            names = batch.column("archive").to_pylist()
            offsets, lengths = (batch.column(c).to_numpy() for c in ("offset", "length"))
            at = 0
            while at < len(names):
                stop, end = at + 1, offsets[at] + lengths[at]
                while stop < len(names) and names[stop] == names[at] and offsets[stop] == end \
                        and end + lengths[stop] - offsets[at] <= READ_BYTES:
                    end += lengths[stop]
                    stop += 1
                if names[at] != name:
                    if file:
                        file.close()
                    name, file = names[at], place.open_input_file(f"{base}/{names[at]}")
                data = file.read_at(int(end - offsets[at]), int(offsets[at]))
                cuts = np.r_[offsets[at:stop] - offsets[at], len(data)].tolist()
                yield _captures([_parsed(data[a:b]) for a, b in zip(cuts, cuts[1:])])
                at = stop
        if file:
            file.close()

    # Places are tiny beside what they lead to, so their own size can't tell how many tasks to use.
    places = stored(found.select("archive", "offset", "length"), "capture-places")
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    return places.repartitionByRange(
        max(tasks, spark.sparkContext.defaultParallelism), "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(
        read, "record_id string, url string, record_type string, payload_bytes long, "
              "payload_digest string, refers_to string, payload binary")


def _captures(records: list[dict]) -> pa.RecordBatch:
    rows = []
    for own in records:
        digest = own["WARC-Payload-Digest"].removeprefix("sha1:")
        whole = own["WARC-Type"] == "response"
        if whole and base64.b32encode(hashlib.sha1(own["payload"]).digest()).decode() != digest:
            raise ValueError(f"damaged payload in {own['WARC-Record-ID']}")
        rows.append((own["WARC-Record-ID"], own["WARC-Target-URI"], own["WARC-Type"],
                     own["payload_bytes"], digest, own.get("WARC-Refers-To"),
                     own["payload"] if whole else None))
    kinds = [pa.string()] * 3 + [pa.int64()] + [pa.string()] * 2 + [pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
        ["record_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, look all their addresses up again, and read what the index finds.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    pages = read_table(spark, tables_dir, "pages")
    path = write_archives(pages, fresh_dir(spark, "captures"))
    kind = dict(pages.dtypes)["page_id"]

    def page_id(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(.*)>$", 1).try_cast(kind)

    return read_captures(spark, path, lookup(spark, path, pages)).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))
