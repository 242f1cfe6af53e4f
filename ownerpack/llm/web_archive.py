"""Write pages as WARC archives that store every distinct payload once, and read them.

Only headers are shuffled to find equal payloads: the page with the smallest id
keeps its payload as a response record, the others become revisit records that
refer to it. Archives are written with Spark's own text writer. A WARC record
ends with two line breaks, which is the separator it is given, so files appear
when their task commits, in any storage that Spark can write.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpack.llm.shared import join_counted, python_tasks, stored

# Bounds of one archive file, and so of what a reading task holds. Only a page
# that is larger by itself exceeds them, in a file of its own.
RECORDS_PER_FILE = 2_000
FILE_BYTES = 256 << 20
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 digest in upper-case base 32: 5 hexadecimal digits give 4 letters."""
    digest = F.sha1(text)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = []
    for at in range(1, 41, 5):
        value = F.conv(F.substring(digest, at, 5), 16, 10).cast("int")
        parts += [F.substring(F.lit(letters), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*parts)


def _record_id(page_id: Column) -> Column:
    """A stable record id, so that a retried task writes the same record."""
    digest = F.md5(F.concat(F.lit("page "), page_id.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per page (page_id, url, html) as WARC files into a new folder.

    Pages are written in classes of similar size, each with as many records a
    file as ``FILE_BYTES`` can hold of its largest.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest id is the response and the others revisit it. A null page has
    an empty payload. A null address is left out of the header; line breaks in
    one are escaped. Page ids must be unique and not null.
    """
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    pages = pages.select("page_id", url.alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    headers = stored(pages.select("page_id", "url", base32_sha1(F.col("html")).alias("digest"),
                                  F.octet_length("html").alias("size")), "headers")
    originals = stored(headers.filter(F.col("size") >= least_bytes).groupBy("digest", "size")
                       .agg(F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n"))
                       .filter("n > 1").drop("n"), "originals")
    revisits = stored(join_counted(headers, originals, ["digest", "size"], "inner", 200)
                      .filter("page_id <> original.page_id").select("page_id", "original"), "revisits")
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def line(name: str, value: Column) -> Column:
        """A header line, or nothing for a null value."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    again = F.col("original").isNotNull()
    http = F.concat(F.lit(_HTTP), F.octet_length("html").cast("string"), F.lit(_END))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))), line("WARC-Date", now), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        line("WARC-Profile", F.when(again, _PROFILE)), line("WARC-Refers-To", _record_id(F.col("original.page_id"))),
        line("WARC-Refers-To-Target-URI", F.col("original.url")), line("X-Page-Id", F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_END), block)
    records = join_counted(pages, revisits, "page_id", "left", 200)
    largest = headers.agg(F.max("size")).first()[0] or 0
    above, per_file = -1, RECORDS_PER_FILE
    while above < largest:
        upto = FILE_BYTES // per_file if per_file > 1 else largest
        (records.filter((F.octet_length("html") > above) & (F.octet_length("html") <= upto)).select(record.alias("value"))
         .write.mode("append").option("lineSep", _END).option("maxRecordsPerFile", per_file).text(path))
        above, per_file = upto, max(per_file // 16, 1)


def _records(data: bytes):
    """Header fields and payload of each record, found by the lengths that the headers state."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(x.split(": ", 1) for x in data[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        yield fields, data[data.index(b"\r\n\r\n", body, end) + 4:end]
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a folder of archives, revisits resolved to their originals.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to,
    url, payload. Size and digest are taken from the payload that is stored; a
    revisit has those of its original and a null payload.
    """
    python_tasks(spark)
    schema = "page_id long, record_type string, record_id string, original string, url string, payload binary, payload_digest string"

    def parse(batches):
        for batch in batches:
            for data in batch.column("content"):
                rows = [(int(f["X-Page-Id"]), f["WARC-Type"], f["WARC-Record-ID"], f.get("WARC-Refers-To"), f.get("WARC-Target-URI"),
                         *((None, None) if f["WARC-Type"] == "revisit" else (p, base64.b32encode(hashlib.sha1(p).digest()).decode())))
                        for f, p in _records(data.as_buffer().to_pybytes())]
                types = [pa.int64(), *[pa.string()] * 4, pa.binary(), pa.string()]
                names = [x.split()[0] for x in schema.split(", ")]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    records = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
               .mapInArrow(parse, schema).withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    headers = stored(records.drop("payload"), "records")
    originals = headers.filter("record_type = 'response'").select(
        F.col("record_id").alias("original"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("size"), F.col("payload_digest").alias("digest"))
    revisits = headers.filter("record_type = 'revisit'").join(originals, "original")
    return (records.filter("record_type = 'response'")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to"), "url", "payload")
            .union(revisits.select("page_id", "size", "digest", "record_type", "refers_to", "url", F.lit(None).cast("binary"))))
