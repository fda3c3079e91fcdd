"""Web archive (WARC) files: writing pages and reading damaged archives.

The writer stores one gzip member per record and writes repeated payloads as revisits of
the first.  The reader checks every record.  Where a check fails it searches on for the
next valid member or version line, reads what follows, and logs the bytes it skipped.
Files are reached through ``pyarrow.fs``, so the folder can be any shared store.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage, output_path, run_id, ship_by_value
from tessera.sources.tables import load

FILE_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
CHUNK = 1 << 18
RECORDS = (
    "path string, offset long, bytes long, record_type string, record_id string, uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)


class Damaged(ValueError):
    """The bytes at this place are no valid record."""


def sha1(data: bytes) -> str:
    """Bare upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: the HTTP response, or its header alone if it revisits another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _filesystem(path: str):
    from pyarrow import fs

    # Hadoop writes local paths as file:/x, other libraries as file:///x.
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``; returns (path, records).

    Among pages with equal payloads the one with the smallest id is a response and the
    others revisit it; a null html is an empty payload.  A task that runs again replaces
    its own files.  An empty table writes no file.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.sha1("html").alias("_digest"))
    # Stored first, so that the join can split the rows of a payload that is very common.
    firsts = cut_lineage(digests.groupBy("_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    revisits = digests.join(firsts, "_digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _filesystem(folder)
        files.create_dir(root, recursive=True)
        part, number, held, records = TaskContext.get().partitionId(), 0, io.BytesIO(), 0

        def close() -> pd.DataFrame:
            name = f"pages-{part:06d}-{number:05d}.warc.gz"
            draft = f"{root}/.{name}.{TaskContext.get().taskAttemptId()}"
            with files.open_output_stream(draft, compression=None) as out:
                out.write(held.getvalue())
            files.move(draft, f"{root}/{name}")
            return pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

        for batch in batches:
            for page, url, html, first in batch.itertuples(index=False):
                name = f"urn:page:{page}"
                uri = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else name
                refers_to = None if pd.isna(first) else f"urn:page:{int(first)}"
                packer = zlib.compressobj(wbits=31)
                held.write(packer.compress(record(name, uri, html.encode("utf-8", "surrogatepass"), refers_to, date)) + packer.flush())
                records += 1
                if held.tell() >= file_bytes:
                    yield close()
                    number, held, records = number + 1, io.BytesIO(), 0
        if records:
            yield close()

    rows = pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
    return cut_lineage(rows.mapInPandas(write, "path string, records long"))


def _plain_record(file, at: int) -> tuple[int, dict[str, str], bytes]:
    """(end, fields, block) of the uncompressed record at ``at``."""
    file.seek(at)
    head = file.read(4096)
    while b"\r\n\r\n" not in head:
        # Twice as much each time, so that a long header is not searched over and over.
        more = file.read(max(CHUNK, len(head))) if head.startswith(VERSION) else b""
        if not more:
            raise Damaged("no record header")
        head += more
    if not head.startswith(VERSION):
        raise Damaged("no version line")
    size = head.index(b"\r\n\r\n") + 4
    lines = head[: size - 4].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines) if colon}
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no content length")
    length = int(fields["content-length"])
    file.seek(at + size)
    block = file.read(length)
    if len(block) < length or file.read(4) != b"\r\n\r\n":
        raise Damaged("record does not end where it says")
    if fields.get("warc-block-digest", "sha1:").removeprefix("sha1:") not in ("", sha1(block)):
        raise Damaged("block digest differs")
    return at + size + length + 4, fields, block


def _member(file, at: int) -> tuple[int, bytes]:
    """(end, content) of the gzip member at ``at``."""
    unpacker, out = zlib.decompressobj(31), []
    file.seek(at)
    while not unpacker.eof:
        packed = file.read(CHUNK)
        if not packed:
            raise Damaged("member is cut off")
        at += len(packed)
        try:
            out.append(unpacker.decompress(packed))
        except zlib.error as error:
            raise Damaged("member fails its check") from error
        if not b"".join(out[:2])[:7].startswith(VERSION[: sum(map(len, out[:2]))]):
            raise Damaged("member holds no record")
    return at - len(unpacker.unused_data), b"".join(out)


def _next_start(file, at: int, size: int) -> int:
    """The first place from ``at`` on where a member or a record may start."""
    while at < size:
        file.seek(at)
        data = file.read(CHUNK + len(VERSION) - 1)
        if places := [k for k in (data.find(MEMBER), data.find(VERSION)) if k >= 0]:
            return at + min(places)
        at += CHUNK
    return size


def salvage(file, size: int) -> Iterator[tuple[int, int, dict[str, str] | None, bytes, str | None]]:
    """(offset, bytes, fields, block, None) of each record, (offset, bytes, None, b"", problem) of each gap.

    Members are read one at a time.  One that holds several records is searched like a
    file; its records carry the offset of the member.
    """
    at, gap, problem = 0, None, None
    while at < size:
        try:
            file.seek(at)
            if file.read(3) == MEMBER:
                end, content = _member(file, at)
                inner = list(salvage(io.BytesIO(content), len(content)))
                if all(fields is None for _, _, fields, _, _ in inner):
                    raise Damaged(inner[0][4] if inner else "member is empty")
                found = [(at, end - at, fields, block, why) for _, _, fields, block, why in inner]
            else:
                end, fields, block = _plain_record(file, at)
                found = [(at, end - at, fields, block, None)]
        except Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            at = _next_start(file, at + 1, size)
            continue
        if gap is not None:
            yield gap, at - gap, None, b"", problem
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield gap, size - gap, None, b"", problem


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records and the quarantined gaps of the archives in ``paths`` (column path).

    Gaps have ``problem`` set and no ``record_type``.  ``payload_bytes`` is that of the full
    payload, also for revisits.  Plain and compressed archives are read alike; an empty
    file has no rows, and a path listed twice is read twice.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows, held = [c.split()[0] for c in RECORDS.split(", ")], [], 0
        for path in (path for batch in batches for path in batch["path"]):
            files, own = _filesystem(path)
            with files.open_input_file(own) as file:
                for offset, size, fields, block, problem in salvage(file, file.size()):
                    if fields is None:
                        rows.append((path, offset, size, *[None] * 7, problem))
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
                    kind, full = fields.get("warc-type"), re.search(rb"(?i)\ncontent-length: *(\d+)", http)
                    length = int(full[1]) if kind == "revisit" and full else len(payload)
                    digest = sha1(payload) if kind != "revisit" else fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    ids = [fields[k].strip("<>") if k in fields else None for k in ("warc-record-id", "warc-target-uri", "warc-refers-to")]
                    rows.append((path, offset, size, kind, *ids, length, digest, payload if with_payload else None, None))
                    held += len(payload) if with_payload else 0
                    if len(rows) >= 10_000 or held >= CHUNK << 4:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return paths.select("path").mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back, one row per page; fails if any of it cannot be read."""
    target = output_path(spark, "page_archives", run_id())
    written = write_archives(load(spark, folder, "pages"), target)
    gap = F.raise_error(F.concat(F.lit("unreadable bytes in "), "path", F.lit(": "), "problem")).cast("boolean")
    found = read_archives(written, with_payload=False).where(F.when(F.col("problem").isNotNull(), gap).otherwise(True))
    number = "try_cast(substring_index({}, ':', -1) as bigint)"
    return found.select(
        F.expr(number.format("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr(number.format("refers_to")).alias("refers_to"),
    )


ship_by_value(sys.modules[__name__])
