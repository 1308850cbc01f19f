"""Web archives packed in ZIP files: written by tasks, read in ranges without extraction."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import zipfile
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.common import checkpointed

ARCHIVE_BYTES = 256 << 20
RUN_BYTES = 4 << 20
MAX_TASKS = 20_000
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record(page_id, url: str | None, payload: bytes, sha1: str, first, date: str) -> bytes:
    """One compressed WARC record; one that revisits ``first`` keeps the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    header = [f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        header.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url))
    if first is not None:
        header += [f"WARC-Refers-To: {name(first)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = http + payload if first is None else http
    header += ["Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{sha1}", f"Content-Length: {len(body)}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    whole = "\r\n".join(["WARC/1.1", *header, "", ""]).encode("utf-8", "replace") + body + b"\r\n\r\n"
    return packer.compress(whole) + packer.flush()


def _parse(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """WARC headers, payload length by the HTTP headers, and the payload."""
    head, _, body = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = body[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def write_page_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a WARC record for each row of ``pages(page_id, url, html)`` into ZIP archives.

    The payload is the html in UTF-8, a null html an empty one. Of equal payloads of at
    least ``min_bytes`` that with the smallest page_id is a response and the others
    revisit it. Rows that repeat this page_id are responses too, and a row with a null
    page_id revisits if it can.

    ``folder`` is a path or URI that all executors share. Each task writes archives of
    its own, under names that no other attempt uses; the returned table (archive,
    records) lists those of the attempts that succeeded. Each archive stores, without
    further compression, the records and an index of their offsets and lengths.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    firsts = hashed.where(F.octet_length("payload") >= min_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    records = hashed.join(firsts.where("n > 1").drop("n"), "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("first")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        task, number = TaskContext.get(), 0
        rows = (row for batch in batches for row in zip(*(c for c in batch.columns)))
        row = next(rows, None)
        while row is not None:
            name = f"{folder}/pages-{task.partitionId():05}-{task.taskAttemptId()}-{number}.zip"
            store, path = fs.FileSystem.from_uri(name)
            store.create_dir(path.rpartition("/")[0])
            offset, index = 0, []
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and offset < ARCHIVE_BYTES:
                        page_id, url, html, sha1, first = (x.as_py() for x in row)
                        record = _record(page_id, url, html, _digest(bytes.fromhex(sha1)), first, date)
                        member.write(record)
                        index.append(f"{offset} {len(record)}\n")
                        offset += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX, "".join(index))
            number += 1
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [len(index)]})

    return checkpointed(records.mapInArrow(write, "archive string, records long"))


def zip_members(file) -> dict[str, tuple[int, int, int]]:
    """(method, offset of the data, stored length) of each member of a ZIP file.

    Reads the end record, the ZIP64 end record where there is one, the central directory
    and the members' local headers, but no member.
    """
    size = file.size()
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack("<II", tail[end + 12 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        file.seek(struct.unpack("<Q", tail[end - 12 : end - 4])[0])
        length, start = struct.unpack("<QQ", file.read(56)[40:56])
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    while at < length:
        method, packed, full, name_len, extra_len, note_len, header = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + name_len].decode("utf-8")
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # Holds 64-bit values for just those fields that are full, in this order.
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + n :]
        file.seek(header)
        local = file.read(30)
        members[name] = method, header + 30 + sum(struct.unpack("<HH", local[26:30])), packed
        at += 46 + name_len + extra_len + note_len
    return members


def _runs(batches):
    """Stretches of whole records of some MB each, from the index of every archive."""
    for batch in batches:
        for name in batch.column("archive").to_pylist():
            store, path = fs.FileSystem.from_uri(name)
            with store.open_input_file(path) as file:
                members = zip_members(file)
                if any(members[m][0] for m in (RECORDS, INDEX)):
                    raise ValueError(f"{name}: its members are compressed and can't be read in ranges")
                _, base, _ = members[RECORDS]
                _, at, length = members[INDEX]
                file.seek(at)
                spans = [tuple(map(int, line.split())) for line in file.read(length).splitlines()]
            runs = []
            for offset, length in spans:
                if not runs or base + offset - runs[-1][0] >= RUN_BYTES:
                    runs.append((base + offset, []))
                runs[-1][1].append(length)
            columns = [name] * len(runs), [r[0] for r in runs], [r[1] for r in runs]
            types = pa.string(), pa.int64(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["archive", "offset", "lengths"])


def _records(batches):
    for batch in batches:
        for name, offset, lengths in zip(*(c.to_pylist() for c in batch.columns)):
            store, path = fs.FileSystem.from_uri(name)
            with store.open_input_file(path) as file:
                file.seek(offset)
                data = io.BytesIO(file.read(sum(lengths)))
            rows = []
            for length in lengths:
                headers, size, payload = _parse(zlib.decompress(data.read(length), 31))
                number = lambda key: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(key, ""))) else None
                digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                intact = kind == "revisit" or _digest(hashlib.sha1(payload).digest()) == digest and len(payload) == size
                rows.append(
                    (number("WARC-Record-ID"), headers.get("WARC-Target-URI"), size, digest, kind, number("WARC-Refers-To"), payload, intact)
                )
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.bool_()]
            names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload", "intact"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_page_archives(archives: DataFrame) -> DataFrame:
    """The records of ``archives(archive)``, a table of paths or URIs of ZIP archives.

    Returns page_id, url, payload_bytes and payload_digest (of the full payload, also for
    revisits), record_type, refers_to, payload (empty for revisits) and intact (whether
    the payload read has the length and digest that the record states). No archives give
    no rows.

    Tasks parse each archive's directories and index, and deal out stretches of some MB.
    Other tasks read these byte ranges alone; nothing is extracted.
    """
    runs = checkpointed(archives.select("archive").mapInArrow(_runs, "archive string, offset long, lengths array<long>"))
    tasks = max(1, min(runs.count(), MAX_TASKS))
    return runs.repartition(tasks, "archive", "offset").mapInArrow(
        _records,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary, intact boolean",
    )
