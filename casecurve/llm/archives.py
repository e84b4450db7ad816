"""Write captured pages as WARC files, read them back and merge their indexes.

Every file is a run of captures sorted by URL key and time. Its index is sorted the same
way, so the whole history needs only a merge: index entries are dealt out by ranges of
keys, and within each range a loser tree merges the runs.

Spark's text writer makes the files: a record ends with two line breaks, which is the
separator it puts behind each row. So they can go to any storage that Spark reaches, and
a task that is lost and repeated leaves no half-written record.
"""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.llm.storage import stored

LEAST_SHARED = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = (
    "run string, place long, offset long, url string, time string, page_id long, payload_bytes long, "
    "payload_digest string, record_type string, refers_to long"
)


def url_key(url: str = "url"):
    """The URL to sort by: the host's labels from the last to the first, then the rest."""
    host = f"lower(regexp_extract({url}, '^[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*@)?([^/?#:]*)', 1))"
    rest = f"regexp_replace({url}, '^[A-Za-z][A-Za-z0-9+.-]*+://[^/?#]*', '')"
    return F.expr(f"concat(array_join(reverse(split({host}, '[.]')), ','), ')', {rest})")


def _record_id(page: str) -> str:
    """SQL for a custom UUID (version 8) that holds a page's id; a null id has a mark of its own."""
    digits = f"lpad(hex(coalesce({page}, 0L)), 16, '0')"
    parts = f"substr({digits}, 1, 8), '-', substr({digits}, 9, 4), '-8000-8', substr({digits}, 13, 3), '-', substr({digits}, 16, 1)"
    return f"concat('<urn:uuid:', lower(concat({parts})), IF({page} IS NULL, '1', '0'), '0000000000>')"


def _page_id(record_id: str) -> int | None:
    digits = record_id.removeprefix("<urn:uuid:").rstrip(">").replace("-", "")
    value = int(digits[:12] + digits[17:21], 16)
    return None if digits[21] == "1" else value - (1 << 64) * (value >> 63)


def write_archives(pages: DataFrame, path: str, time: str = "current_timestamp()", records: int = 4000) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into gzipped WARC files under ``path``.

    Of records with equal payloads of at least 1000 bytes, that with the largest page id
    holds the payload and the others refer to it. A null html is an empty payload. ``time``
    is the SQL expression of the capture's time; a file holds at most ``records`` records.
    """
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace(F.col("url").cast("string"), r"[\r\n]+", "").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.date_format(F.expr(time), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
    )
    prints = pages.select("page_id", F.octet_length("html").alias("bytes"), F.sha1(F.col("html").cast("binary")).alias("digest"))
    prints = stored(prints.where(f"bytes >= {LEAST_SHARED} AND page_id IS NOT NULL"), "payloads")
    last = prints.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    visits = prints.join(last, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.withColumn("digest", F.sha1(F.col("html").cast("binary"))).join(visits, ["page_id", "digest"], "left")
    http = "concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ', octet_length(html), '\r\n\r\n')"
    block = f"concat({http}, IF(refers_to IS NULL, html, ''))"
    head = f"""concat('WARC/1.1\r\nWARC-Type: ', IF(refers_to IS NULL, 'response', 'revisit'),
        '\r\nWARC-Record-ID: ', {_record_id("page_id")}, '\r\nWARC-Date: ', time,
        coalesce(concat('\r\nWARC-Target-URI: ', url), ''), '\r\nWARC-Payload-Digest: sha1:', digest,
        coalesce(concat('\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: ', IF(refers_to IS NULL, NULL, {_record_id("refers_to")})), ''),
        '\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ', octet_length(block), '\r\n\r\n')"""
    rows = rows.withColumn("block", F.expr(block)).sortWithinPartitions(url_key(), "time", "page_id")
    writer = rows.select(F.concat(F.expr(head), "block").alias("value")).write
    writer.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records).text(path)


def read_records(data: bytes):
    """The records of an uncompressed WARC file: offset, header fields, payload and its full length."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start, length = end + 4, int(fields["Content-Length"])
        block = data[start : start + length]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield at, fields, payload, int(http.rsplit(b"Content-Length: ", 1)[1])
        at = start + length + 4


def _entries(batches):
    import pyarrow as pa

    names = [c.split()[0] for c in ENTRY.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64()}
    types = [kinds[c.split()[1]] for c in ENTRY.split(", ")]
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            out = []
            for n, (offset, fields, payload, size) in enumerate(read_records(gzip.decompress(content.as_buffer()))):
                kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
                    raise ValueError(f"damaged record at {offset} in {path}")
                of = fields.get("WARC-Refers-To")
                page = _page_id(fields["WARC-Record-ID"])
                out.append((path, n, offset, fields.get("WARC-Target-URI"), fields["WARC-Date"], page, size, digest, kind, of and _page_id(of)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of a match, so a new item meets one rival per level."""

    def __init__(self, runs: list[list[tuple]]):
        self.rest = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.rest]
        self.losers = [-1] * len(runs)
        for i in reversed(range(len(runs))):
            self._play(i)

    def _beats(self, a: int, b: int) -> bool:
        if a < 0 or b < 0:  # a place not yet taken wins, and so moves up
            return a < 0
        return self.heads[a] is not None and (self.heads[b] is None or self.heads[a] < self.heads[b])

    def _play(self, player: int) -> None:
        node = (player + len(self.heads)) // 2
        while node:
            if self._beats(self.losers[node], player):
                self.losers[node], player = player, self.losers[node]
            node //= 2
        self.losers[0] = player

    def __iter__(self):
        while self.heads and (item := self.heads[best := self.losers[0]]) is not None:
            yield item
            self.heads[best] = next(self.rest[best], None)
            self._play(best)


def _merged(batches):
    import pyarrow as pa
    from pyspark import TaskContext

    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    runs: dict[str, list[tuple]] = {}
    order = lambda x: (x is None, x or 0)
    keys = zip(*(table.column(c).to_pylist() for c in ("run", "key", "time", "page_id", "place")))
    for i, (run, key, time, page, place) in enumerate(keys):
        runs.setdefault(run, []).append((key is not None, key or "", time, order(page), run, place, i))
    for run in runs.values():  # in order already, unless pieces of it arrived late
        run.sort()
    merged = table.take(pa.array([item[-1] for item in LoserTree(list(runs.values()))]))
    first = TaskContext.get().partitionId() << 33
    merged = merged.append_column("history", pa.array(range(first, first + len(merged)), pa.int64()))
    yield from merged.to_batches(max_chunksize=10_000)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """The index of all records under ``path``, ordered by URL key and time.

    ``history`` numbers the entries in that order (with gaps). Every payload is checked
    against its digest on the way. ``run`` and ``offset`` say where a record lies.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    entries = stored(files.mapInArrow(_entries, ENTRY).withColumn("key", url_key()), "capture-index")
    ranges = entries.repartitionByRange("key", "time", "page_id")
    return ranges.mapInArrow(_merged, f"{ENTRY}, key string, history long")
