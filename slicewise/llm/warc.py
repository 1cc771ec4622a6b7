"""WARC archives: written with repeated payloads replaced by references, read in parallel."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAGIC = "WARC/1.0\r\n"
_END = "\r\n\r\n"
#: The standard's name for records whose payload equals that of an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_FIELD = re.compile(rb"(?m)^([A-Za-z0-9-]+):[ \t]*(.*?)\r?$")
_LINKS = "file string, split long, bytes long, at long, leaves long"
_RECORDS = "file string, at long, record_id string, uri string, record_type string, " \
           "refers_to string, payload_bytes long, payload_digest string, payload binary, " \
           "piece binary, ends long"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", min_shared_bytes: int = 1_000) -> None:
    """Write one record per row into WARC files below ``folder``, which must not exist.

    Of rows with equal payloads of at least ``min_shared_bytes`` the one with the largest id is a
    ``response``; the others are ``revisit`` records that refer to it and carry no payload. All
    other rows are responses, and so are all that share the largest id. A NULL payload is empty; a NULL URI leaves its field out. Payloads
    shared by several rows are first listed in a table, ``shared``, so that Spark knows its size
    when it chooses how to join it.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("number"),
                        F.regexp_replace(F.col(uri_col), "[\r\n]", "").alias("uri"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).alias("size"))
    rows.where(F.col("size") >= min_shared_bytes).groupBy("digest") \
        .agg(F.max("number").alias("keeper"), F.count("*").alias("rows")).where("rows > 1") \
        .select("digest", "keeper").write.parquet(f"{folder}/shared")
    shared = pages.sparkSession.read.parquet(f"{folder}/shared")
    revisit = F.col("keeper").isNotNull() & (F.col("keeper") != F.col("number"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), F.col("size").cast("string"),
                    F.lit(_END))
    block = F.when(revisit, F.lit(b"")).otherwise(F.concat(http.cast("binary"), F.col("payload")))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                        "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Date: "), now,
        F.lit("\r\nWARC-Record-ID: <urn:record:"), F.coalesce("id", F.lit("")), F.lit(">"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.col("uri")), F.lit("")),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:record:"),
                                 F.col("keeper").cast("string"),
                                 F.lit(">\r\nWARC-Profile: " + REVISIT_PROFILE))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nX-Payload-Length: "), F.col("size").cast("string"),
        F.lit("\r\nContent-Length: "), F.octet_length("block").cast("string"), F.lit(_END))
    rows.join(shared, "digest", "left").withColumn("block", block) \
        .select(F.concat(header.cast("binary"), F.col("block")).cast("string")) \
        .write.option("lineSep", _END).text(f"{folder}/archives")


def _header(text: bytes) -> tuple[dict[bytes, bytes], int]:
    """The fields behind a magic line and where the block starts; no fields if it is no record."""
    end = text.find(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in _FIELD.findall(text[:end])} if end >= 0 else {}
    if b"warc-type" in fields and fields.get(b"content-length", b"").isdigit():
        return fields, end + 4
    return {}, 0


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], int, bytes]]:
    """File split, offset within it and text for each stretch between two magic lines."""
    split, at = None, 0
    for batch in batches:
        for file, start, text in zip(*batch.columns, strict=True):
            if (now := (file.as_py(), start.as_py())) != split:
                split, at = now, 0
            data = text.as_py()
            yield split, at, data
            at += len(data) + len(MAGIC)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each candidate record of a split: its offset, and the offset at which the chain of
    records that starts there leaves the split. Both count from the start of the split's text."""
    def rows(split: tuple[str, int], size: int, found: list[tuple[int, int]]) -> pa.RecordBatch:
        leaves: dict[int, int] = {}
        for at, following in reversed(found):
            leaves[at] = following if following >= size else leaves.get(following, -1)
        n = len(leaves) + 1
        return pa.RecordBatch.from_arrays(
            [pa.array([split[0]] * n), pa.array([split[1]] * n, pa.int64()),
             pa.array([size] * n, pa.int64()), pa.array([None, *leaves], pa.int64()),
             pa.array([None, *leaves.values()], pa.int64())], ["file", "split", "bytes", "at", "leaves"])

    split, size, found = None, 0, []
    for now, at, text in _splits(batches):
        if now != split:
            if split:
                yield rows(split, size, found)
            split, found = now, []
        size = at + len(text) + len(MAGIC)
        fields, start = _header(text)
        if fields:
            found.append((at, at + len(MAGIC) + start + int(fields[b"content-length"]) + 4))
    if split:
        yield rows(split, size, found)


def _entries(links: DataFrame) -> DataFrame:
    """The true records at which the chain from the start of each file enters its splits.

    Candidates point to where their chain leaves their split. Pointers are doubled until no
    further split is reached, so a file of n splits takes about log2(n) steps.
    """
    order = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = links.where("at is null").select(
        "file", "split", "bytes", F.coalesce(F.sum("bytes").over(order), F.lit(0)).alias("first"))
    jumps = links.where("leaves >= 0").drop("bytes").join(splits, ["file", "split"]).select(
        "file", (F.col("first") + F.col("at")).alias("at"),
        (F.col("first") + F.col("leaves")).alias("to")).checkpoint()
    reached = splits.groupBy("file").agg(F.lit(0).cast("long").alias("at"))
    # The text before the first magic line is empty, so the first record stands behind it.
    reached = reached.select("file", F.lit(len(MAGIC)).cast("long").alias("at")).checkpoint()
    count, before = reached.count(), -1
    while count != before:
        before = count
        reached = reached.union(reached.join(jumps, ["file", "at"]).select("file", "to")) \
            .distinct().checkpoint()
        jumps = jumps.join(jumps.select("file", F.col("at").alias("to"), F.col("to").alias("then")),
                           ["file", "to"]).select("file", "at", F.col("then").alias("to")).checkpoint()
        count = reached.count()
    inside = (F.col("at") >= F.col("first")) & (F.col("at") < F.col("first") + F.col("bytes"))
    return splits.join(reached, "file").where(inside).groupBy("file", "split").agg(
        F.min("at").alias("entry")).join(splits, ["file", "split"], "right")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all WARC files below ``folder``.

    Columns: ``record_id``, ``uri``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in hex, computed for responses, as noted for revisits) and, unless
    left out, ``payload``. Files are read in splits. A payload may itself hold magic lines and
    whole records: tasks note for each candidate where the next record would start, and only
    what the chain from the start of a file reaches is a record. To each task goes one number per
    split of the input.
    """
    text = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary"))
    links = text.mapInArrow(_links, _LINKS).checkpoint()
    entries = {(r.file, r.split): (r.first, r.entry) for r in _entries(links).toLocalIterator()}
    shared = spark.sparkContext.broadcast(entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        held, now, start, need = [], None, 0, 0
        for split, at, data in _splits(batches):
            first, entry = shared.value[split]
            at += first
            if split != now:
                if held:
                    out.append(_piece(now[0], start, held, need))
                held, now, need = [], split, 0
            if held and at < need:
                held += [MAGIC.encode(), data]
            elif entry is None or at < entry:
                if at or data:
                    out.append((split[0], at, *[None] * 7, MAGIC.encode() + data, None))
                continue
            else:
                fields, block = _header(data)
                if not fields:
                    continue
                held, start = [data], at
                need = at + len(MAGIC) + block + int(fields[b"content-length"]) + 4
            if sum(map(len, held)) + start + len(MAGIC) >= need - 4:
                out.append((split[0], start, *_record(b"".join(held), with_payload), None, None))
                held = []
            if len(out) >= 500:
                yield _batch(out)
                out = []
        if held:
            out.append(_piece(now[0], start, held, need))
        if out:
            yield _batch(out)

    found = text.mapInArrow(run, _RECORDS)
    return _joined(found if with_payload else found.checkpoint(), with_payload)


def _piece(file: str, start: int, held: list[bytes], need: int) -> tuple:
    return (file, start, *[None] * 7, b"".join(held), need)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in _RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[kind]) for column, (_, kind) in
         zip(zip(*rows, strict=True), fields, strict=True)], [name for name, _ in fields])


def _record(text: bytes, with_payload: bool) -> tuple:
    """The columns of one record, given what follows its magic line."""
    fields, start = _header(text)
    name = re.compile(rb"^<urn:record:(.*)>$")
    value = {k: name.sub(rb"\1", v).decode("utf-8", "replace") for k, v in fields.items()}
    block = text[start:start + int(fields[b"content-length"])]
    kind = value[b"warc-type"]
    payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if kind == "revisit":
        size = int(value.get(b"x-payload-length", "0"))
        digest = value.get(b"warc-payload-digest", "").removeprefix("sha1:").lower()
    return (value.get(b"warc-record-id"), value.get(b"warc-target-uri"), kind,
            value.get(b"warc-refers-to"), size, digest, payload if with_payload else None)


def _joined(found: DataFrame, with_payload: bool) -> DataFrame:
    """Adds records that run over the end of a split, from their pieces."""
    columns = ["record_id", "uri", "record_type", "refers_to", "payload_bytes", "payload_digest"] \
        + ["payload"] * with_payload
    pieces = found.where("piece is not null").select("file", "at", "piece", "ends").checkpoint()
    heads = pieces.where("ends is not null").select("file", F.col("at").alias("start"), "ends")
    whole = pieces.drop("ends").join(heads, "file").where("at >= start and at < ends").groupBy("file", "start") \
        .agg(F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("parts")) \
        .select("file", "start", F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(
            done, part["piece"])).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(file, at, *_record(text, with_payload), None, None)
                    for file, at, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            if rows:
                yield _batch(rows)

    return found.where("piece is null").select(*columns).union(
        whole.mapInArrow(run, _RECORDS).select(*columns))
