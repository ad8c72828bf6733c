"""Read and write WARC archives through a chunk table, so that no record has to fit in memory.

A chunk table has one row per `record_id` and `chunk_no`, with the payload `chunk`, `is_last`, and the
record's `page_id` and `url`. Rows read from an archive also carry the record's cumulative `payload_bytes`
and SHA-1 `payload_digest`, up to and including that chunk.

All file I/O uses Spark's text source with a NUL byte as the line separator. This streams bytes unchanged
to and from any file system that Spark supports, and lets its commit protocol handle task retries.
"""

import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.errors import DataError
from harvestcast.llm.frames import (
    to_bytes_array,
    prepare_for_skew_join,
    materialise,
    text_or_empty,
    workspace,
)
from harvestcast.llm.warc_format import (
    RESPONSE,
    REVISIT,
    deflate_record,
    inflate_records,
)
from harvestcast.operators.row_streams import (
    RowIterator,
    ddl_to_arrow_schema,
    rows_to_batches,
    map_partition_rows,
)
from harvestcast.sources.files import Location, ManagedFolder

CHUNK_BYTES = 2**16
MIN_REVISIT_BYTES = 1_000
PIECE_BYTES = 2**13
LINE_SEPARATOR = b"\0"
# Make Hadoop read `.gz` files without decompressing them, still one task per file. The shaded client renames a key.
PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}
CHUNK_COLUMNS = ["record_id", "chunk_no", "chunk", "is_last", "page_id", "url"]
RECORD_SCHEMA = "record_id string, page_id bigint, url string, payload_bytes bigint, payload_digest string"
READ_SCHEMA = (
    f"archive string, record_no bigint, {RECORD_SCHEMA}, record_type string, original string, "
    "chunk_no bigint, is_last boolean, status string"
)


def chunk_pages(
    pages: DataFrame, chunk_bytes: int = CHUNK_BYTES, crawl: str = ""
) -> DataFrame:
    """Split (page_id, url, html) rows into a chunk table. A null or empty page produces one empty chunk.

    The record ID is derived from these three values and the `crawl` name. Task retries and duplicate rows
    therefore produce the same ID, while a later crawl of an unchanged page produces a new one.
    """
    record_hash = F.md5(
        F.concat(
            F.lit(crawl),
            F.to_json(
                F.struct("page_id", "url", F.xxhash64("payload").alias("payload"))
            ),
        )
    )
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    last_chunk_no = F.expr(f"greatest(length(payload) - 1, 0) DIV {chunk_bytes}").cast(
        "int"
    )
    chunks = F.transform(
        F.sequence(F.lit(0), "last_no"),
        lambda n: F.substring("payload", n * chunk_bytes + 1, chunk_bytes),
    )
    return (
        pages.select(
            F.col("page_id").cast("long"),
            "url",
            text_or_empty("html").cast("binary").alias("payload"),
        )
        .withColumns({"record_id": record_id, "last_no": last_chunk_no})
        .select(
            "record_id",
            "page_id",
            "url",
            "last_no",
            F.posexplode(chunks).alias("chunk_no", "chunk"),
        )
        .withColumn("is_last", F.col("chunk_no") == F.col("last_no"))
        .select(*CHUNK_COLUMNS)
    )


def _partition_and_sort_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def _deduplicate_chunks(record_id: str, rows: RowIterator) -> RowIterator:
    expected_chunk_no = 0
    for row in rows:
        if row["chunk_no"] == expected_chunk_no:
            yield row
            if row["is_last"]:
                return
            expected_chunk_no += 1
    raise ValueError(f"Record {record_id} lacks its chunk {expected_chunk_no}.")


def _digest_records(rows: RowIterator) -> RowIterator:
    for record_id, record_rows in groupby(rows, itemgetter("record_id")):
        digest, size = hashlib.sha1(), 0
        for row in _deduplicate_chunks(record_id, record_rows):
            digest.update(chunk := row.pop("chunk"))
            size += len(chunk)
        yield row | {"payload_bytes": size, "payload_digest": digest.hexdigest()}


def _mark_revisits(
    records: DataFrame, archived: DataFrame | None, min_revisit_bytes: int
) -> DataFrame:
    """Set `original` on records with a duplicate payload. Archived responses take precedence over new records."""
    payload_key = F.struct("payload_digest", "payload_bytes")
    meets_min_size = F.col("payload_bytes") >= min_revisit_bytes
    candidates = records.withColumn("is_archived", F.lit(False))
    if archived is not None:
        valid_responses = archived.filter(
            (F.col("record_type") == RESPONSE) & (F.col("status") == "ok")
        )
        candidates = candidates.union(
            valid_responses.dropna(subset="record_id").select(
                *records.columns, F.lit(True)
            )
        )
    original_id = F.max(F.struct("is_archived", "page_id", "record_id"))["record_id"]
    originals = (
        candidates.filter(meets_min_size)
        .groupBy(payload_key.alias("payload"))
        .agg(original_id.alias("kept"))
    )
    matched = (
        records.filter(meets_min_size)
        .withColumn("payload", payload_key)
        .join(prepare_for_skew_join(originals, "payload"), "payload")
    )
    marked = matched.select(
        *records.columns, F.nullif("kept", "record_id").alias("original")
    )
    return marked.unionByName(records.filter(~meets_min_size), allowMissingColumns=True)


def _split_into_lines(blocks: Iterator[bytes]) -> RowIterator:
    """Split a stream of gzip members at NUL bytes, which the writer restores. Every gzip flush contains one."""
    remainder = b""
    for block in blocks:
        line, separator, remainder = (remainder + block).rpartition(LINE_SEPARATOR)
        if separator:
            yield {"line": line}
    if remainder:
        yield {
            "line": remainder + gzip.compress(b"", mtime=0).removesuffix(LINE_SEPARATOR)
        }


def _write_lines(lines: DataFrame, folder: str) -> None:
    """Write one archive per task to a staging folder, and move it into place once all are written and renamed."""
    spark = lines.sparkSession
    target = Location(lines.sparkSession, folder)
    staging = ManagedFolder(spark, target.qualified().rpartition("/")[0], "_archives")
    try:
        lines.select(F.col("line").cast("string")).write.text(
            staging.path, "none", LINE_SEPARATOR.decode()
        )
        for name in staging.child_names():
            if name.endswith(".txt"):
                archive = Location(
                    spark, f"{staging.path}/{name.removesuffix('.txt')}.warc.gz"
                )
                Location(spark, f"{staging.path}/{name}").move_to(archive)
        staging.move_to(target)
    finally:
        staging.remove()


def write_chunks(
    chunks: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    in_order: bool = False,
    archived: DataFrame | None = None,
) -> None:
    """Write a chunk table as `.warc.gz` files into a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the record with the highest (page_id, record_id)
    is written as a response and the rest as revisits. Duplicate chunks are written once; a missing chunk
    fails the job. Set `in_order` to skip a shuffle when each record's chunks are contiguous and ordered within
    one partition. The table is read twice, because each header needs its payload's size and digest.

    `archived` holds the records of earlier crawls, as returned by `read_records`. A payload already stored in one
    of their valid responses is written as a revisit. Read such crawls from a common parent folder.
    """
    if Location(chunks.sparkSession, folder).exists():
        raise DataError(f"{folder} exists already, and archives are never overwritten.")
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def compress_records(rows: RowIterator) -> Iterator[bytes]:
        for record_id, record_rows in groupby(rows, itemgetter("record_id")):
            record = next(record_rows)
            yield from deflate_record(
                record,
                (row["chunk"] for row in _deduplicate_chunks(record_id, record_rows)),
                warc_date,
            )

    chunks = chunks.select(*CHUNK_COLUMNS)
    with workspace(chunks.sparkSession) as scratch:
        digests = map_partition_rows(
            chunks if in_order else _partition_and_sort_chunks(chunks),
            _digest_records,
            RECORD_SCHEMA,
        )
        records = _mark_revisits(
            scratch.table(digests.distinct()), archived, min_revisit_bytes
        )
        headers = records.withColumn("chunk_no", F.lit(-1))
        rows = headers.unionByName(
            chunks.drop("page_id", "url"), allowMissingColumns=True
        )
        _write_lines(
            map_partition_rows(
                _partition_and_sort_chunks(rows),
                lambda partition: _split_into_lines(compress_records(partition)),
                "line binary",
            ),
            folder,
        )


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archived: DataFrame | None = None,
) -> None:
    """Archive (page_id, url, html) rows of any size, encoding the html as UTF-8; see `write_chunks`.

    Null html becomes an empty payload, a null or empty url becomes `about:blank`, and a null page_id sorts lowest.
    Rows are deduplicated on all three columns. Other columns are ignored, and an empty table
    produces a folder with no records.
    """
    chunks = chunk_pages(
        pages, chunk_bytes, crawl=Location(pages.sparkSession, folder).qualified()
    )
    write_chunks(
        chunks, folder, captured_at, min_revisit_bytes, in_order=True, archived=archived
    )


def _iter_file_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        files = pc.run_end_encode(batch["archive"])
        for archive, (start, end) in zip(
            files.values, pairwise([0, *files.run_ends.to_pylist()]), strict=True
        ):
            path, content = archive.as_py(), LINE_SEPARATOR.join(
                [*to_bytes_array(batch["line"][start:end]), b""]
            )
            yield from (
                (path, content[offset : offset + PIECE_BYTES])
                for offset in range(0, len(content), PIECE_BYTES)
            )


def read_chunks(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    payloads: bool = True,
) -> DataFrame:
    """Read all `.warc.gz` files under a folder, including third-party archives, into a chunk table.

    The `chunk` column is omitted if `payloads` is false. A record's last row carries its `status`: ok,
    digest_mismatch or damaged. Corruption affects only the gzip members that contain it. Payloads exclude
    HTTP headers, and a revisit references its `original`. The pair (`archive`, `record_no`) uniquely
    identifies a record even when record IDs are duplicated.
    """
    schema = READ_SCHEMA + (", chunk binary" if payloads else "")
    arrow_schema = ddl_to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> RowIterator:
        for archive, blocks in groupby(_iter_file_blocks(batches), itemgetter(0)):
            record_no = 0
            for row in inflate_records(map(itemgetter(1), blocks), chunk_bytes):
                yield row | {"archive": archive, "record_no": record_no}
                record_no += row["is_last"]

    reader = spark.read.options(
        **PASSTHROUGH_CODEC_OPTIONS,
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    files = reader.text(folder, lineSep=LINE_SEPARATOR.decode())
    lines = files.selectExpr("_metadata.file_path AS archive", "binary(value) AS line")
    return lines.mapInArrow(
        lambda batches: rows_to_batches(parse_archives(batches), arrow_schema), schema
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archived record, with the payload size and digest computed while reading.

    A revisit takes both from its original, whose page_id is in `refers_to`. If the original is invalid or
    missing from the folder, these are null and the status is `no_original`.
    """
    records = materialise(
        read_chunks(spark, folder, payloads=False)
        .filter("is_last")
        .drop("chunk_no", "is_last"),
        "records",
    )
    is_revisit = F.col("record_type").eqNullSafe(REVISIT) & (F.col("status") == "ok")
    originals = (
        records.filter(~is_revisit & (F.col("status") == "ok"))
        .groupBy(F.col("record_id").alias("original"))
        .agg(
            F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias("found")
        )
    )
    revisits = records.filter(is_revisit).join(
        prepare_for_skew_join(originals, "original"), "original", "left"
    )
    resolved_columns = {
        name: F.col("found")[name] for name in ("payload_bytes", "payload_digest")
    } | {
        "refers_to": F.col("found.page_id"),
        "status": F.expr("if(found IS NULL, 'no_original', status)"),
    }
    other_records = records.filter(~is_revisit)
    return other_records.unionByName(
        revisits.withColumns(resolved_columns).drop("found"), allowMissingColumns=True
    )


def read_payloads(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the chunk table of all valid records, resolving each revisit to its original's chunks.

    A record can be validated only after it is fully read, so the archives are verified first and then read again.
    Damaged records and revisits without an original are excluded entirely; `read_records` lists them.
    """
    record_key = F.struct("archive", "record_no").alias("holder")
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    valid_records = read_records(spark, folder).filter("status = 'ok'")
    payload_records = valid_records.filter(~is_revisit).select("*", record_key)
    original_keys = payload_records.groupBy(F.col("record_id").alias("original")).agg(
        F.min("holder").alias("holder")
    )
    records = payload_records.unionByName(
        valid_records.filter(is_revisit).join(
            prepare_for_skew_join(original_keys, "original"), "original"
        )
    )
    chunks = read_chunks(spark, folder, chunk_bytes).select(
        record_key, "chunk_no", "chunk", "is_last"
    )
    return records.join(chunks.hint("merge"), "holder").select(
        "archive", "record_no", "record_type", *CHUNK_COLUMNS
    )


def read_pages(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one (page_id, url, html) row per valid response or revisit.

    Unlike `read_payloads`, this holds each whole page in memory. The url is returned as archived, with
    percent-encoding. Invalid UTF-8 bytes become replacement characters.
    """
    chunks = read_payloads(spark, folder, chunk_bytes).filter(
        F.col("record_type").isin(RESPONSE, REVISIT)
    )
    sorted_chunks = F.sort_array(
        F.collect_list(
            F.struct("chunk_no", F.col("chunk").cast("string").alias("text"))
        )
    )
    html = F.make_valid_utf8(F.array_join(sorted_chunks["text"], "")).alias("html")
    return (
        chunks.groupBy("archive", "record_no", "page_id", "url")
        .agg(html)
        .select("page_id", "url", "html")
    )
