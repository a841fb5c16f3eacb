"""Web archives of crawled pages, and an index that finds the captures of a URL with a few range reads.

Archives are WARC 1.1 files, written record by record by Spark's text writer, so any file system that Spark
writes to can hold them and a lost task leaves nothing behind. The index has two levels: capture lines sorted by
reversed host and path, in compressed blocks; and a sparse directory with the first key of each block.
"""

from __future__ import annotations

import io
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import islice
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.scratch import saved

LEAST_SHARED = 100  # bytes from which a repeated payload is stored once
SENT_DIGESTS = 500_000  # repeated payloads whose digests are sent to all tasks; more are joined by a shuffle
SENT_BLOCKS = 200_000  # blocks whose keys are sent to all tasks at a time
BLOCK_LINES = 3000
_END = "\r\n\r\n"


def _open(path: str) -> io.BufferedReader:
    """A stored file, opened by its URI on any machine."""
    system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path).replace("s3a://", "s3://", 1))
    return io.BufferedReader(system.open_input_file(name), 1 << 20)


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z", records_per_file: int = 20_000) -> None:
    """Write a record for every row (page_id, url, html) of `pages` to WARC files in the new folder `path`.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least `LEAST_SHARED` bytes only that of the smallest
    page_id is stored; the others become revisit records that name it. Rows that share this page_id are all stored.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    repeated = saved(rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    known = F.broadcast(repeated) if repeated.count() <= SENT_DIGESTS else repeated
    joined = rows.join(known, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    F.lit("Content-Length: "), F.octet_length("payload").cast("string"), F.lit(_END))
    body = F.when(revisit, "").otherwise(F.col("payload").cast("string"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("page_id"))), line("WARC-Date", F.lit(captured)),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", page(F.col("first"))), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")), F.lit("\r\n"), http, body)
    joined.select(record.alias("record")).write.option("lineSep", _END).option("maxRecordsPerFile", records_per_file).text(path)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)


def _record(stream: io.BufferedReader) -> tuple[dict[str, str], bytes] | None:
    """Fields and block of the record at which the stream stands, or None at its end."""
    head = b""
    while line := stream.readline():
        if line == b"\r\n":
            fields = _fields(head)
            block = stream.read(int(fields["Content-Length"]))
            stream.read(len(_END))
            return fields, block
        head += line
    return None


def _page(urn: str | None) -> int | None:
    number = urn[len("<urn:page:"):-1] if urn else ""
    return int(number) if number else None


def capture(archive: str, stream: io.BufferedReader, offset: int) -> dict:
    """One capture, read by its offset: its payload is checked against the digest; a revisit has none."""
    stream.seek(offset)
    fields, block = _record(stream)
    http, _, payload = block.partition(_END.encode())
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and sha256(payload).hexdigest() != digest:
        raise ValueError(f"the record at {offset} of {archive} is damaged")
    return {"page_id": _page(fields["WARC-Record-ID"]), "payload_bytes": int(_fields(http)["Content-Length"]),
            "payload_digest": digest, "record_type": kind, "refers_to": _page(fields.get("WARC-Refers-To")),
            "url": fields.get("WARC-Target-URI"), "payload": payload if kind == "response" else None}


def url_key(url: str | None) -> str:
    """Sort key of a URL: `https://www.Shop.example.org/a?b` is `org,example,shop)/a?b`. Null is empty, line breaks are as in archives."""
    url = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # no valid address; it is sorted as it stands
        return url
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}" + f"?{parts.query}" * bool(parts.query) if host else url


def write_index(spark: SparkSession, archives: str, path: str, block_lines: int = BLOCK_LINES) -> None:
    """Index the WARC files of the folder `archives` in the new folder `path`.

    Lines are dealt by ranges of key and place, so that a host or page with very many captures is shared by several tasks.
    """
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["path"]:
                rows, offset = [], 0
                with _open(archive) as stream:
                    while record := _record(stream):
                        url = record[0].get("WARC-Target-URI")
                        rows.append((url_key(url), url, archive, offset, stream.tell() - offset))
                        offset = stream.tell()
                yield pd.DataFrame(rows, columns=["key", "url", "archive", "offset", "length"])

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, lines = TaskContext.get().partitionId() << 32, 0, []

        def block(part: list[tuple]) -> pd.DataFrame:
            text = "\n".join(json.dumps(row) for row in part)
            return pd.DataFrame([(task + number, part[0][0], part[-1][0], zlib.compress(text.encode()))],
                                columns=["block", "first_key", "last_key", "lines"])

        for batch in batches:
            lines += batch.itertuples(index=False, name=None)
            while len(lines) >= block_lines:
                yield block(lines[:block_lines])
                lines, number = lines[block_lines:], number + 1
        if lines:
            yield block(lines)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archives).select("path")
    lines = saved(files.repartition(spark.sparkContext.defaultParallelism * 2).mapInPandas(
        listed, "key string, url string, archive string, offset long, length long"))
    (lines.repartitionByRange("key", "archive", "offset").sortWithinPartitions("key", "archive", "offset")
     .mapInPandas(packed, "block long, first_key string, last_key string, lines binary").write.parquet(path))


def _entries(lines: bytes) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(lines).decode().split("\n")]


class CaptureIndex:
    """Captures of a few URLs at a time. Holds the directory: one key for each block of a few thousand captures."""

    def __init__(self, spark: SparkSession, path: str):
        self.blocks = spark.read.parquet(path)
        rows = sorted(self.blocks.select("first_key", "last_key", "block").collect())
        self.first, self.last, self.numbers = ([r[k] for r in rows] for k in range(3))

    def find(self, url: str) -> list[dict]:
        """All captures of a URL: a binary search for its blocks, then a range read for each capture."""
        key = url_key(url)
        numbers = self.numbers[bisect_left(self.last, key):bisect_right(self.first, key)]
        found = []
        for row in self.blocks.where(F.col("block").isin(numbers)).select("lines").collect() if numbers else []:
            for own, _, archive, offset, _ in _entries(row.lines):
                if own == key:
                    with _open(archive) as stream:
                        found.append(capture(archive, stream, offset))
        return found


_CAPTURE = {"page_id": "long", "payload_bytes": "long", "payload_digest": "string", "record_type": "string", "refers_to": "long", "url": "string"}


def _read(places: DataFrame) -> DataFrame:
    """The captures at `places` (archive, offset), read archive by archive."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for archive, part in batch.groupby("archive"):
                with _open(archive) as stream:
                    for offset in sorted(part["offset"]):
                        found = capture(archive, stream, offset)
                        rows.append([found[name] for name in _CAPTURE])
            yield pd.DataFrame(rows, columns=list(_CAPTURE), dtype=object)

    return (places.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset").mapInPandas(
        read, ", ".join(f"{name} {kind}" for name, kind in _CAPTURE.items())))


def _places(blocks: DataFrame) -> DataFrame:
    """(block, key, archive, offset) of every capture listed in `blocks`."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, lines in zip(batch["block"], batch["lines"]):
                yield pd.DataFrame([(number, key, archive, offset) for key, _, archive, offset, _ in _entries(lines)], columns=["block", "key", "archive", "offset"])

    return blocks.select("block", "lines").mapInPandas(listed, "block long, key string, archive string, offset long")


def read_captures(spark: SparkSession, index: str) -> DataFrame:
    """Every indexed capture, read from its archive: page_id, payload_bytes, payload_digest, record_type, refers_to, url."""
    return _read(_places(spark.read.parquet(index)))


def find_captures(urls: DataFrame, index: str, url_col: str = "url", sent_blocks: int = SENT_BLOCKS) -> DataFrame:
    """The captures of all URLs in a table, in the columns of `read_captures`; each capture comes once, however often its URL is asked for.

    Tasks search the directory for the blocks that may list a URL. Only these are unpacked, and only the captures found
    there are read. A directory of more than `sent_blocks` blocks is searched part by part, so what tasks get stays small.
    """
    spark = urls.sparkSession
    blocks = spark.read.parquet(index)
    keys = saved(urls.select(F.pandas_udf(lambda part: part.map(url_key), "string")(F.col(url_col)).alias("key")).distinct())
    directory = blocks.select("first_key", "last_key", "block").orderBy("first_key", "last_key", "block").toLocalIterator()
    found = [keys.select(F.lit(0).cast("long").alias("block"), "key").limit(0)]
    while part := list(islice(directory, sent_blocks)):
        found.append(keys.where(F.col("key").between(part[0].first_key, part[-1].last_key)).mapInPandas(_search(spark, part), "block long, key string"))
    wanted = saved(reduce(DataFrame.unionByName, found))
    places = _places(blocks.join(wanted.select("block").distinct(), "block", "left_semi"))
    return _read(places.join(wanted, ["block", "key"], "left_semi").select("archive", "offset"))


def _search(spark: SparkSession, directory: list):
    """Function of batches of keys that gives the numbers of the blocks whose range holds them, by binary search."""
    sent = spark.sparkContext.broadcast(tuple([row[k] for row in directory] for k in range(3)))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, last, numbers = sent.value
        for batch in batches:
            yield pd.DataFrame([(number, key) for key in batch["key"] for number in numbers[bisect_left(last, key):bisect_right(first, key)]],
                               columns=["block", "key"])

    return searched
