"""Web pages written as WARC archives, read back, and indexed in one global order.

Every task writes its pages to an archive of its own, one gzip member per
record.  Of pages with equal content one is stored as a response; the others
revisit it and store headers only.  Reading an archive gives a run of
captures sorted by address key and time.  Runs are then merged: each task
takes one range of keys from all runs and merges them in a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.staging import read_corpus, staged
from marketlens.session import new_run_dir

CAPTURES_PER_MERGE = 200_000
READ_BYTES = 1 << 20
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page string, url string, record_type string, refers_to string, "
           "payload_bytes long, payload_digest string, archive string, offset long, length long")


def url_key(url: str) -> str:
    """An address as a sort key: host labels from the last one on, then port, path and query in lower case."""
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host, port = parts.hostname or "", parts.port
    except ValueError:  # not an address; it sorts as it is
        return url.lower()
    labels = host.removeprefix("www.").split(".")
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(labels))}{f':{port}' if port else ''}){parts.path or '/'}{query}".lower()


def header_text(value: str) -> str:
    """``value`` for a header line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: str, url: str, html: bytes, refers_to: str | None, captured_at: str) -> bytes:
    """One record.  A revisit keeps the page's HTTP header, which tells the length of its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + (html if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PAGE_URN}{page}>",
             f"WARC-Date: {captured_at}", f"WARC-Target-URI: {header_text(url)}", f"WARC-Payload-Digest: sha1:{payload_digest(html)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive_writer(folder: str):
    """Write the pages of a task to one archive and return its path.

    A repeated task writes a new file; only files of tasks that Spark
    accepted are listed, so what a lost one left behind is never read.
    """
    def run(batches):
        target, path = fs.FileSystem.from_uri(folder)
        target.create_dir(path)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with target.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, html, refers_to, captured_at in zip(*(batch[c] for c in ("page", "url", "html", "refers_to", "captured_at"))):
                    packer = zlib.compressobj(3, wbits=31)
                    out.write(packer.compress(warc_record(page.as_py(), url.as_py(), html.as_py(), refers_to.as_py(), captured_at.as_py())))
                    out.write(packer.flush())
                    records += 1
        if records:
            yield pa.record_batch([[f"{folder}/{name}"], [records]], ["archive", "records"])
    return run


def records_of(archive: str):
    """Yield ``(offset, length, record)`` for every gzip member of an archive, one in memory at a time."""
    source, path = fs.FileSystem.from_uri(archive)
    with source.open_input_stream(path, compression=None) as stream:
        offset, data = 0, stream.read(READ_BYTES)
        while data:
            member, parts, length = zlib.decompressobj(wbits=31), [], 0
            while not member.eof:
                if not data:
                    raise EOFError(f"{archive} ends within a record")
                parts.append(member.decompress(data))
                length += len(data) - len(member.unused_data)
                data = member.unused_data or stream.read(READ_BYTES)
            yield offset, length, b"".join(parts)
            offset += length


def headers_of(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def capture_of(record: bytes) -> tuple:
    """What a record says of its page; a stored payload is measured and held against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = headers_of(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest, size = warc["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers_of(http)["Content-Length"])
    if warc["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
    page, refers_to = (warc[h][len(PAGE_URN) + 1:-1] if h in warc else None for h in ("WARC-Record-ID", "WARC-Refers-To"))
    url = warc["WARC-Target-URI"]
    return url_key(url), warc["WARC-Date"], page, url, warc["WARC-Type"], refers_to, size, digest


def columns_of(rows: list[tuple], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, schema.field(n).type) for n, c in zip(names, zip(*rows))], names)


ARROW_CAPTURE = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in CAPTURE.split(", ")])


def read_runs(batches):
    """The captures of each archive as a sorted run, numbered by ``place``."""
    schema = ARROW_CAPTURE.append(pa.field("place", pa.int64()))
    for batch in batches:
        for archive in batch["archive"].to_pylist():
            captures = ((*capture_of(record), archive, offset, length) for offset, length, record in records_of(archive))
            run = sorted(captures, key=capture_order)
            yield columns_of([(*row, i) for i, row in enumerate(run)], schema.names, schema)


def capture_order(row: tuple) -> tuple:
    """Address key, time, then archive and offset, which no two captures share."""
    return row[0].encode(), row[1], row[8], row[9]


def loser_tree_merge(runs: list[list[tuple]], key):
    """Merge sorted runs.  Inner nodes hold the loser of their match, so each
    row that leaves costs one match per level on the way up from its run."""
    count, sources = len(runs), [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    keys = [None if head is None else key(head) for head in heads]

    def wins(a: int, b: int) -> bool:
        return keys[b] is None or (keys[a] is not None and keys[a] <= keys[b])

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and keys[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        keys[best] = None if heads[best] is None else key(heads[best])
        node = (best + count) // 2
        while node:
            if not wins(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def merge_range(batches):
    """Merge what the runs hold of one range of keys; rows come run by run, each in its own order."""
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ARROW_CAPTURE.names)):
            runs.setdefault(row[8], []).append(row)
    merged = list(loser_tree_merge(list(runs.values()), capture_order))
    if merged:
        yield columns_of(merged, ARROW_CAPTURE.names, ARROW_CAPTURE)


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``(page, digest, refers_to)`` of pages whose content a page with a smaller id has too."""
    digests = pages.where(F.octet_length("html") >= min_bytes).select("id", "page", F.sha2("html", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min(F.struct("id", "page")).alias("first"), F.count(F.lit(1)).alias("pages"))
    again = first.where("pages > 1").select("digest", F.col("first.page").alias("refers_to"))
    return digests.join(again, "digest").where("page != refers_to").select("page", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   time_col: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a WARC record per page below ``folder`` and return the ``archive`` files with their ``records``.

    Of pages with equal content of at least ``min_revisit_bytes``, the one
    with the smallest id is a response and the others revisit it; rows
    repeated with id and content are alike.  A null content, address or id is
    empty (an empty id is the smallest).  Without ``time_col`` all pages bear
    the time of the call.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    time = F.date_format(time_col, "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_col else F.lit(None)
    rows = pages.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("page"),
        F.coalesce(F.col(url_col), F.lit("")).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("html"),
        F.coalesce(time, F.lit(now)).alias("captured_at"))
    marked = rows.withColumn("digest", F.sha2("html", 256)).join(revisits(rows, min_revisit_bytes), ["page", "digest"], "left")
    return staged(marked.select("page", "url", "html", "refers_to", "captured_at").mapInArrow(
        archive_writer(folder), "archive string, records long"), "archives")


def capture_histories(archives: DataFrame) -> DataFrame:
    """The captures in ``archives`` (column ``archive``) in one global order of address key and time.

    ``position`` rises in that order.  Each row tells where its record lies
    (``archive, offset, length``) and what it says of its page.
    """
    files = archives.select("archive")
    runs = staged(files.repartition(max(1, files.count())).mapInArrow(read_runs, f"{CAPTURE}, place long"), "capture-runs")
    ranges = -(-runs.count() // CAPTURES_PER_MERGE) or 1
    in_ranges = runs.repartitionByRange(ranges, "url_key", "captured_at", "archive", "offset").sortWithinPartitions("archive", "place")
    return staged(in_ranges.mapInArrow(merge_range, CAPTURE).withColumn("position", F.monotonically_increasing_id()), "capture-histories")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold of each."""
    pages = read_corpus(spark, tables_dir, "pages")
    id_type = pages.schema["page_id"].dataType
    captures = capture_histories(write_archives(pages, new_run_dir(spark, "web-archives")))
    return captures.select(
        F.expr("nullif(page, '')").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("nullif(refers_to, '')").cast(id_type).alias("refers_to"), "url_key", "captured_at", "position")
