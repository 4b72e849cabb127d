"""Web archive of WARC files with a two-level index of compressed, sorted URL keys."""

from __future__ import annotations

import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.common import cut_lineage
from gondola.sources.storage import open_store

MIN_REVISIT_BYTES = 100
BLOCK_ENTRIES = 1000
FILE_BYTES = 1 << 30
# Characters that stay as they are in keys and headers; white space and others are percent-encoded.
_URL_MARKS = "/?&=%:+,;@~!$'()*#[]"
_CAPTURES = "entry string, file string, offset long, length long"
_SHARDS = "first_entry string, file string, directory_offset long, directory_length long"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")


def url_key(url: str | None) -> str:
    """Sort key that keeps a site's pages together: reversed host, then path and query.

    ``https://www.Example.com/a?b`` gives ``com,example,www)/a?b``.
    """
    url = url or ""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return quote(url, safe=_URL_MARKS)
    name = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    return quote(f"{name}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe=_URL_MARKS)


def _entry(url: str | None, page_id: int | None) -> str:
    return f"{url_key(url)} {'' if page_id is None else page_id}"


def _squeeze(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One compressed record; a revisit keeps the HTTP headers only, with the length of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}:{uuid.uuid4()}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe=_URL_MARKS))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return _squeeze("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def _parse(record: bytes) -> dict:
    head, _, rest = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    page = fields["WARC-Record-ID"].split(":")[2]
    return {"page_id": int(page) if page else None, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": int(fields["WARC-Refers-To"].split(":")[2].rstrip(">")) if revisit else None,
            "payload_bytes": length, "payload_digest": digest, "payload": None if revisit else payload}


def _write_records(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        out, path, at = None, "", 0
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if out is None or at > FILE_BYTES:
                    if out is not None:
                        out.close()
                    # A name of its own for every attempt: a repeated task never touches files that are in use.
                    path, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                data = _record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["refers_to"])
                out.write(data)
                found.append((_entry(row["url"], row["page_id"]), path.rpartition("/")[2], at, len(data)))
                at += len(data)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)],
                                                 names=["entry", "file", "offset", "length"])
        if out is not None:
            out.close()

    return write


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to WARC files in ``folder``, which must exist.

    Of rows with equal html of at least 100 bytes, those with the smallest
    page_id are written in full and the others as revisits of it; a null
    page_id counts as larger than any other.  A null html is an empty one.
    Returns where each record lies: entry (URL key and page_id), file, offset
    and length.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"))
    first = (rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    marked = rows.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(again, F.col("first_id")).alias("refers_to"))
    return cut_lineage(marked.mapInArrow(_write_records(folder), _CAPTURES))


def _write_shard(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, at, directory, lines, out = f"{uuid.uuid4().hex}.index", 0, [], [], None

        def flush() -> None:
            nonlocal at, lines
            data = _squeeze("\n".join(lines).encode())
            directory.append(f"{lines[0].split('\t')[0]}\t{at}\t{len(data)}")
            out.write(data)
            at += len(data)
            lines = []

        for batch in batches:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                lines.append("\t".join(map(str, row.values())))
                if len(lines) == BLOCK_ENTRIES:
                    flush()
        if out is not None:
            if lines:
                flush()
            data = _squeeze("\n".join(directory).encode())
            out.write(data)
            out.close()
            yield pa.RecordBatch.from_pylist([{"first_entry": directory[0].split("\t")[0], "file": name,
                                               "directory_offset": at, "directory_length": len(data)}])

    return write


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted index of ``captures`` and return its shards, one row for each file.

    A shard holds blocks of compressed entries in sorted order and, at its
    end, a directory with the first entry and place of each block.
    """
    ordered = captures.select("entry", "file", "offset", "length").repartitionByRange("entry", "file", "offset")
    return cut_lineage(ordered.sortWithinPartitions("entry", "file", "offset")
                       .mapInArrow(_write_shard(folder), _SHARDS))


def find_captures(entries: DataFrame, shards: DataFrame, folder: str) -> DataFrame:
    """Places of all records of the wanted ``entries`` (column entry, no repeats).

    Wanted entries are sorted, so that each task walks through few shards.
    For each, binary search finds the shard, then the block in the shard's
    directory, and only that block is read.
    """
    # One row for each index file.
    known = sorted(((r["first_entry"] or "").encode(), r["file"], r["directory_offset"], r["directory_length"])
                   for r in shards.toLocalIterator())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        firsts = [k[0] for k in known]
        kept: dict[str, tuple] = {"shard": (None,), "block": (None,)}

        def read(name: str, offset: int, length: int) -> list[list[bytes]]:
            with store.open_input_file(f"{root}/{name}") as file:
                return [x.split(b"\t") for x in zlib.decompress(file.read_at(length, offset), 31).split(b"\n")]

        def cached(kind: str, *place) -> tuple[list, list]:
            if kept[kind][0] != place:
                rows = read(*place)
                kept[kind] = (place, [r[0] for r in rows], rows)
            return kept[kind][1:]

        for batch in batches:
            found = []
            for entry in batch.column("entry").to_pylist():
                wanted = entry.encode()
                # Equal entries may go on over several shards or blocks; the first may begin in the one before.
                for _, *shard in known[max(0, bisect_left(firsts, wanted) - 1):bisect_right(firsts, wanted)]:
                    keys, blocks = cached("shard", *shard)
                    for block in blocks[max(0, bisect_left(keys, wanted) - 1):bisect_right(keys, wanted)]:
                        names, rows = cached("block", shard[0], int(block[1]), int(block[2]))
                        for row in rows[bisect_left(names, wanted):bisect_right(names, wanted)]:
                            found.append((entry, row[1].decode(), int(row[2]), int(row[3])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)],
                                                 names=["entry", "file", "offset", "length"])

    return (entries.select("entry").repartitionByRange("entry").sortWithinPartitions("entry")
            .mapInArrow(find, _CAPTURES))


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read and check the records at the given places, file by file in order of their offsets.

    The payload of a revisit is null; its length and digest are those of the
    full payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, file = None, None
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for place in batch.slice(start, 500).to_pylist():
                    if place["file"] != name:
                        if file is not None:
                            file.close()
                        name = place["file"]
                        file = store.open_input_file(f"{root}/{name}")
                    rows.append(_parse(file.read_at(place["length"], place["offset"])))
                yield pa.RecordBatch.from_pylist(rows, schema)
        if file is not None:
            file.close()

    return (captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, _RECORDS))


def archive_and_read_back(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages``, index the archive, look every page up in the index and read its record.

    Returns one row per row of ``pages``: see ``read_records``.
    """
    captures = write_archive(pages, folder)
    shards = build_index(captures, folder)
    places = find_captures(captures.select("entry").distinct(), shards, folder)
    return read_records(places, folder)
