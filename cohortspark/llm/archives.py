"""Convert legacy ARC web archives to WARC, and read both.

An ARC file opens with a version block that names the fields of all later header lines; each
record then gives its length in such a line. The converter gives every record what WARC asks for
and ARC lacks: an identifier (the same on every run), an ISO timestamp, a type and digests.
Captures whose payload equals an earlier one become revisit records without a payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import run_folder

_ARC = "archive string, offset long, url string, ip string, date string, mime string, head binary, payload binary, digest string"
_WARC = "record_id string, type string, url string, date string, refers_to string, head binary, payload binary, digest string"
#: Header fields by the name in the version block; both versions have these, version 2 has more.
_FIELDS = {"URL": "url", "IP-address": "ip", "Archive-date": "date", "Content-type": "mime", "Archive-length": "length"}
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its empty line, and the payload; a block without such a header is all payload."""
    if block.startswith(b"HTTP/"):
        for end in (b"\r\n\r\n", b"\n\n"):
            if (at := block.find(end)) >= 0:
                return block[: at + len(end)], block[at + len(end) :]
    return b"", block


def parse_arc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of an ARC stream without its version block. A header line may hold spaces in its URL, so
    fields are counted from the right."""
    names, offset = None, 0
    while line := stream.readline():
        at, offset = offset, offset + len(line)
        if not line.strip():
            continue
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if names is None:  # filedesc://name ip date type length
            block = stream.read(int(parts[-1]))
            offset += len(block)
            names = [_FIELDS.get(n, n) for n in block.decode("utf-8", "replace").splitlines()[1].split(" ")]
            continue
        fields = dict(zip(names[1:], parts[len(parts) - len(names) + 1 :], strict=True))
        block = stream.read(int(fields["length"]))
        if len(block) < int(fields["length"]):
            raise ValueError(f"the record at byte {at} ends before its declared length")
        offset += len(block)
        head, payload = split_http(block)
        yield {"offset": at, "url": " ".join(parts[: len(parts) - len(names) + 1]), "ip": fields["ip"], "date": fields["date"],
               "mime": fields["mime"], "head": head, "payload": payload, "digest": payload_digest(payload)}


def parse_warc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Response, resource and revisit records of a WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        head, payload = split_http(stream.read(int(fields["content-length"])))
        yield {"record_id": fields["warc-record-id"], "type": fields["warc-type"], "url": fields.get("warc-target-uri"),
               "date": fields["warc-date"], "refers_to": fields.get("warc-refers-to"), "head": head, "payload": payload,
               "digest": fields["warc-payload-digest"].removeprefix("sha1:")}


def _read(spark: SparkSession, path: str, schema: str, parse: Callable[[io.BufferedIOBase], Iterator[dict]]) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content"), strict=True):
                stream = io.BytesIO(content.as_buffer())
                if stream.read(2) == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))
                else:
                    stream.seek(0)
                rows, size = [], 0
                for row in parse(stream):
                    rows.append({"archive": archive.as_py().rpartition("/")[2]} | row)
                    size += len(row["payload"])
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files in a folder, plain or gzipped: archive, offset, url, ip, date, mime, HTTP head,
    payload and digest (SHA-1 in base 32). A record cut short is an error."""
    return _read(spark, path, _ARC, parse_arc)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder: record_id, type, url, date, refers_to, head, payload and digest."""
    return _read(spark, path, _WARC, parse_warc)


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _name(archive: str, offset: str) -> Column:
    """An identifier made from the record's place, so that a repeated run writes the same."""
    digest = F.sha1(F.concat(F.col(archive), F.lit("#"), F.col(offset).cast("string")).cast("binary"))
    return F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-5$3-a$4-$5>")


def convert(records: DataFrame, rank: Column, least: int = 0) -> str:
    """Write ARC records as gzipped WARC files into a new folder of the shared working folder; return it.

    Of records with equal payloads of `least` bytes or more, the one with the smallest `rank` (then by
    its place in the archives) stays a response, and the others revisit it. `rank` is an expression
    over the records that never is null.
    """
    ranked = records.withColumn("rank", F.struct(rank.alias("rank"), "archive", "offset"))
    groups = (ranked.where(F.octet_length("payload") >= least).groupBy("digest")
              .agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1"))
    joined = ranked.join(groups.select("digest", "first"), "digest", "left").withColumn(
        "first", F.when(F.octet_length("payload") >= least, F.col("first")))
    revisit = F.coalesce(F.col("first") != F.col("rank"), F.lit(False))
    kind = F.when(revisit, "revisit").when(F.octet_length("head") > 0, "response").otherwise("resource")
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    date = F.regexp_replace(F.rpad("date", 14, "0"), r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", kind), _field("WARC-Record-ID", _name("archive", "offset")),
        _field("WARC-Date", date), _field("WARC-Target-URI", F.col("url")), _field("WARC-IP-Address", F.col("ip")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(_field("WARC-Refers-To", _name("first.archive", "first.offset")),
                                 _field("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        _field("Content-Type", F.when(F.octet_length("head") > 0, "application/http; msgtype=response").otherwise(F.col("mime"))),
        _field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    path = run_folder(records.sparkSession, "warc")
    # Bytes pass unchanged through the text writer, which ends each record as the format asks.
    (joined.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
    return path


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add payload_bytes and first_head, the HTTP head of the record that holds the payload: for a revisit
    those of the response it refers to."""
    whole = records.where("type <> 'revisit'").withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    held = whole.select(F.col("record_id").alias("refers_to"), "payload_bytes", F.col("head").alias("first_head"))
    again = records.where("type = 'revisit'")
    columns = [c for c in records.columns if c != "payload"]
    return (whole.select(*columns, "payload_bytes", F.lit(None).cast("binary").alias("first_head"))
            .unionByName(again.join(held, "refers_to", "left").select(*columns, "payload_bytes", "first_head")))
