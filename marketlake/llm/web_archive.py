"""Content-addressed archive of web pages as WARC records.

Each distinct payload is stored once under its SHA-256. The exact headers of every record are stored apart,
with the address of their payload. Of records with equal payloads, the one with the largest id is a response;
the others are revisits that refer to it. Records and pages come back by a join of headers and payloads, after
each payload's digest has been verified: a payload that doesn't match its address stops the job.

A null payload is empty. A page without a URL has its record's own name as target. Of repeated rows one
is the response. Rows without an id are archived too; they are a response only where no row with an id is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.llm.common import saved, table
from marketlake.operators.joins import join_hot
from marketlake.session import work_root

LINE = "\r\n"
HTTP = LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@F.arrow_udf(StringType())
def base32(digest: pa.Array) -> pa.Array:
    return pa.array([base64.b32encode(x.as_py()).decode() for x in digest], pa.string())


def _name(entry: str) -> Column:
    """A record's own URI: its page's id and its number in the archive."""
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(f"{entry}.id").cast("string"), F.lit("")), F.lit(":"), F.col(f"{entry}.number").cast("string"))


def headers(at: datetime) -> Column:
    """The exact header block of a record (entry, response, url, sha1, bytes)."""
    revisit = F.col("entry") != F.col("response")
    target = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), _name("entry"))
    date = at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    length = F.lit(len(HTTP)) + F.when(revisit, 0).otherwise(F.col("bytes"))
    lines = [F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
             F.concat(F.lit("WARC-Record-ID: <"), _name("entry"), F.lit(">")), F.concat(F.lit("WARC-Target-URI: "), target), F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.unhex("sha1"))),
             F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}{LINE}WARC-Refers-To: <"), _name("response"), F.lit(">"))),
             F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), length.cast("string"))]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(LINE * 2)).cast("binary")


def write_archive(pages: DataFrame, folder: str, id_col: str, url: str = "url", payload: str = "html", at: datetime | None = None) -> None:
    """Archives ``pages`` under ``folder``: tables ``payloads`` and ``records``. ``at`` is the records' date, now by default."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("address", F.sha2("payload", 256))
    rows.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{folder}/payloads")
    entry = F.struct("id", F.monotonically_increasing_id().alias("number")).alias("entry")
    found = saved(rows.select("address", "url", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("sha1"), entry))
    responses = found.groupBy("address").agg(F.max("entry").alias("response"))
    records = join_hot(found, responses, "address", ["entry"])
    records.select(F.col("entry.id").alias("id"), "address", headers(at or datetime.now(UTC)).alias("header")).write.parquet(f"{folder}/records")


def field(name: str) -> Column:
    """A named field of a record's header, null if it has none."""
    return F.nullif(F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(address, payload) of every stored payload, verified."""
    stored = spark.read.parquet(f"{folder}/payloads")
    wrong = F.raise_error(F.concat(F.lit("payload doesn't match its digest "), "address"))
    return stored.select("address", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(wrong.cast("binary")).alias("payload"))


def read_records(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Every record's id and header with its full payload, or with other columns of ``stored`` by address."""
    return join_hot(spark.read.parquet(f"{folder}/records"), payloads(spark, folder) if stored is None else stored, "address", ["header"])


def warc(spark: SparkSession, folder: str) -> DataFrame:
    """(id, record): the exact bytes of every WARC record. A revisit has no payload of its own."""
    body = F.when(field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return read_records(spark, folder).select("id", F.concat("header", F.lit(HTTP.encode()), body, F.lit((LINE * 2).encode())).alias("record"))


def export(spark: SparkSession, folder: str, target: str) -> None:
    """Writes the records as gzipped WARC files."""
    ends = len(LINE * 2)  # the writer puts the end of each record
    text = F.expr(f"substring(record, 1, octet_length(record) - {ends})").cast("string")
    warc(spark, folder).select(text.alias("value")).write.option("lineSep", LINE * 2).option("compression", "gzip").text(target)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages and reads the archive back: each page's record with its payload's size and digest."""
    folder = work_root(spark, "web_archive")
    write_archive(table(spark, root, "pages"), folder, "page_id")
    facts = payloads(spark, folder).select("address", F.octet_length("payload").cast("long").alias("payload_bytes"), base32(F.unhex(F.sha1("payload"))).alias("payload_digest"))
    refers_to = F.nullif(F.regexp_extract(field("WARC-Refers-To"), r"urn:page:(-?\d*):", 1), F.lit("")).cast("long")
    return read_records(spark, folder, facts).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", field("WARC-Type").alias("record_type"), refers_to.alias("refers_to"))
