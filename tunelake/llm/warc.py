"""Read and write web archives (WARC 1.1) as a table of chunks.

A record's payload is split into rows that share its `record_id`, with a zero-based `chunk_no` and
a running payload digest. The reader and writer both stream these rows and never buffer a whole
record, so a crawl can be read, filtered and rewritten in bounded memory regardless of record size.

Tasks open the archives directly, so the folder must be on a filesystem accessible to Arrow.
"""

import hashlib
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tunelake.llm.rows import bytes_or_empty
from tunelake.llm.storage import resolve_filesystem
from tunelake.operators.joins import lookup_join
from tunelake.operators.skew import repartition_for_fanout
from tunelake.sources.files import HadoopFileSystem
from tunelake.workspace import materialize, scratch

CHUNK_BYTES = 1 << 16
CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "head": pa.binary(),
        "data": pa.binary(),
    }
)

# Maps record metadata columns to WARC header fields. WARC-Page-ID is a custom extension.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "stated_digest": "WARC-Payload-Digest",
    "page_id": "WARC-Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
# A WARC header over this limit is malformed. For HTTP headers, the excess is treated as payload.
_MAX_HEADER_BYTES = 1 << 24


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Archive rows of (page_id, url, html) in a new `folder` and return each archive's `path`.

    Every row becomes a record, including duplicates. Identical payloads of at least
    `min_revisit_bytes` bytes are deduplicated: the one with the smallest page_id is stored, and the
    rest become revisit records that refer to it. Null ids sort last, null html is treated as empty,
    and a null url becomes `about:blank`. Other columns are ignored.

    The paths are also recorded in `<folder>/_manifest`. Each task attempt writes its own file and
    only files in the manifest are committed, so executor loss cannot duplicate or truncate records.
    """
    warc_date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    with scratch(pages.sparkSession) as workspace:
        payloads = pages.select(
            "page_id", "url", bytes_or_empty("html").alias("payload")
        ).withColumns({"size": F.length("payload"), "digest": F.sha2("payload", 256)})
        originals = workspace.keep(
            payloads.where(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        chunks = _chunk_pages(
            lookup_join(payloads, originals, ["digest"], "left"), chunk_bytes
        )
        return _write_archives(
            chunks, partial(_with_headers, date=warc_date), folder, compression_level
        )


def write_chunks(
    chunks: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Archive records from `read_chunks` in a new `folder`, with a manifest as in `write_pages`.

    Headers and payloads are preserved byte for byte. Rows may be in any order, duplicates are
    dropped, and other columns are ignored. Running digests are verified during the write, so a
    missing or modified chunk raises an error identifying its record.
    """
    record_key = ("path", "record_no")
    projected = chunks.select(
        *record_key, "chunk_no", "is_last", "digest_so_far", "head", "data"
    )
    sorted_chunks = repartition_for_fanout(projected, *record_key).sortWithinPartitions(
        *record_key, "chunk_no"
    )
    return _write_archives(sorted_chunks, _verify_chunks, folder, compression_level)


def list_committed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of each archive that this module committed to the folder's manifest."""
    return spark.read.schema("path string").parquet(f"{folder}/_manifest/paths")


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each externally written archive in a folder or matching a glob."""
    files = spark.read.load(pattern, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives in the `path` column into chunks (`CHUNK_SCHEMA`).

    The payload is the message body for HTTP records and the entire block for other records.
    Chunk 0 also carries the raw WARC and HTTP headers in `head`. Record ids may not be unique, so
    `record_no` gives each record's zero-based index within its `path`. An empty payload yields one
    empty chunk. A truncated or malformed archive raises an error that includes its path.
    """
    read_partition = partial(_read_archives, chunk_bytes=chunk_bytes)
    return repartition_for_fanout(archives.select("path"), "path").mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with its computed `payload_bytes` and SHA-256 `payload_digest`.

    Revisits inherit both from the response they refer to, along with its page id as
    `original_page_id`. These are null if the response isn't in `chunks`. `intact` indicates whether
    the digest matches the declared one, and is null if the record declares no hexadecimal SHA-256.
    """
    payload_renames = {
        "bytes_so_far": "payload_bytes",
        "digest_so_far": "payload_digest",
    }
    last_chunks = chunks.where("is_last").drop("chunk_no", "is_last", "head", "data")
    records = materialize(last_chunks.withColumnsRenamed(payload_renames))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original_page_id"),
        *payload_renames.values(),
    ).dropDuplicates(["refers_to"])
    revisits = records.where(is_revisit).drop(*payload_renames.values())
    resolved = lookup_join(revisits, originals, ["refers_to"], "left")
    expected_digest = F.nullif(
        F.regexp_extract("stated_digest", "^sha256:([0-9a-f]{64})$", 1), F.lit("")
    )
    indexed = non_revisits.unionByName(resolved, allowMissingColumns=True)
    return indexed.withColumn("intact", expected_digest == F.col("payload_digest"))


def _chunk_pages(pages: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each page into ordered chunks. A revisit record gets a single empty chunk."""

    def build_record_id(id_column: str) -> Column:
        id_hash = F.md5(F.concat_ws(":", F.col(id_column).cast("string"), "digest"))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(id_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    starts = F.sequence(F.lit(1), F.greatest("size", F.lit(1)), F.lit(chunk_bytes))
    chunks = F.transform(
        starts, lambda start: F.substring("payload", start, chunk_bytes)
    )
    records = pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("page_id").alias("record_id"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.when(is_revisit, build_record_id("original")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("stated_digest"),
        F.translate(F.col("page_id").cast("string"), "\r\n", "  ").alias("page_id"),
        "size",
        F.when(is_revisit, F.array(F.lit(b""))).otherwise(chunks).alias("pieces"),
    )
    return records.select(
        *_HEADER_FIELDS, "size", F.posexplode("pieces").alias("chunk_no", "data")
    )


def _write_archives(
    chunks: DataFrame, prepare: Callable, folder: str, level: int
) -> DataFrame:
    folder = HadoopFileSystem(chunks.sparkSession).qualified(folder)
    write_partition = partial(
        _write_archive, prepare=prepare, folder=folder, level=level
    )
    chunks.mapInArrow(write_partition, "path string").write.parquet(
        f"{folder}/_manifest/paths"
    )
    return list_committed_archives(chunks.sparkSession, folder)


def _write_archive(
    batches: Iterable[pa.RecordBatch], prepare: Callable, folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's chunks to one file, with one gzip member per record.

    `prepare` converts the partition's rows to chunks with `chunk_no`, `is_last`, `head` and `data`.
    """
    slices = (
        batch.slice(offset, 64)
        for batch in batches
        for offset in range(0, batch.num_rows, 64)
    )
    chunks = prepare(
        chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    filename = f"pages-{uuid4().hex}.warc.gz"
    fs, fs_path = resolve_filesystem(folder)
    fs.create_dir(fs_path)
    with fs.open_output_stream(f"{fs_path}/{filename}", None, _BUFFER_BYTES) as archive:
        for chunk in chain([first_chunk], chunks):
            if chunk["chunk_no"] == 0:
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                archive.write(compressor.compress(chunk["head"]))
            archive.write(compressor.compress(chunk["data"]))
            if chunk["is_last"]:
                archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
    yield pa.record_batch({"path": [f"{folder}/{filename}"]})


def _verify_chunks(chunks: Iterable[dict]) -> Iterator[dict]:
    """Deduplicate sorted chunks, raising on a missing chunk or a running digest mismatch."""
    for (path, record_no), record_chunks in groupby(
        chunks, itemgetter("path", "record_no")
    ):
        error_message = f"record {record_no} of {path} has a missing or changed chunk"
        digest = hashlib.sha256()
        for expected_chunk_no, (chunk_no, duplicates) in enumerate(
            groupby(record_chunks, itemgetter("chunk_no"))
        ):
            chunk = next(duplicates)
            digest.update(chunk["data"])
            if (
                chunk_no != expected_chunk_no
                or digest.hexdigest() != chunk["digest_so_far"]
            ):
                raise ValueError(error_message)
            yield chunk
        if not chunk["is_last"]:
            raise ValueError(error_message)


def _with_headers(chunks: Iterable[dict], date: str) -> Iterator[dict]:
    """Add `head` to the first chunk of each page and `is_last` to every chunk."""
    for chunk in chunks:
        if chunk["chunk_no"] == 0:
            remaining_bytes = chunk["size"] if chunk["record_type"] == "response" else 0
            chunk["head"] = _build_record_header(chunk, remaining_bytes, date)
        remaining_bytes -= len(chunk["data"])
        yield chunk | {"is_last": not remaining_bytes}


def _build_record_header(chunk: dict, stored_bytes: int, date: str) -> bytes:
    http_header = _HTTP_HEADER_TEMPLATE % chunk["size"]
    fields = {field: chunk[column] for column, field in _HEADER_FIELDS.items()} | {
        "WARC-Target-URI": quote(chunk["url"], safe=punctuation),
        "WARC-Date": date,
        "WARC-Profile": _REVISIT_PROFILE if chunk["refers_to"] else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + stored_bytes,
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http_header


def _read_archives(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, fs_path = resolve_filesystem(path)
        with io.BufferedReader(fs.open_input_stream(fs_path), _BUFFER_BYTES) as archive:
            try:
                for row in _read_records(archive, chunk_bytes):
                    rows.append(row | {"path": path})
                    buffered_bytes += len(row["data"]) + len(row["head"] or b"")
                    if buffered_bytes >= 4 * _BUFFER_BYTES or len(rows) >= 4096:
                        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (OSError, ValueError) as error:
                raise ValueError(f"cannot read the archive {path}: {error}") from error
    if rows:
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _read_records(archive: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    version_lines = filter(
        bytes.strip, iter(partial(archive.readline, _MAX_HEADER_BYTES), b"")
    )
    for record_no, version_line in enumerate(version_lines):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:20]!r}")
        header_lines = _read_header(archive, _MAX_HEADER_BYTES)
        if not header_lines or header_lines[-1].strip():
            raise ValueError("a record's header has no end")
        fields = _parse_fields(header_lines[:-1])
        if not fields.get("content-length", "").isdigit():
            raise ValueError("a record has no length")
        remaining_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            http_header = _read_header(archive, min(remaining_bytes, _MAX_HEADER_BYTES))
            remaining_bytes -= sum(map(len, http_header))
            header_lines += http_header

        raw_headers = b"".join([version_line, *header_lines])
        record = {
            column: fields.get(field.lower())
            for column, field in _HEADER_FIELDS.items()
        }
        digest = hashlib.sha256()
        payload_size = remaining_bytes
        for chunk_no in count():
            data = archive.read(min(remaining_bytes, chunk_bytes))
            if remaining_bytes and not data:
                raise ValueError("it ends inside a record")
            remaining_bytes -= len(data)
            digest.update(data)
            yield record | {
                "record_no": record_no,
                "chunk_no": chunk_no,
                "is_last": not remaining_bytes,
                "bytes_so_far": payload_size - remaining_bytes,
                "digest_so_far": digest.hexdigest(),
                "head": None if chunk_no else raw_headers,
                "data": data,
            }
            if not remaining_bytes:
                break


def _read_header(archive: io.BufferedReader, limit: int) -> list[bytes]:
    """Read lines up to and including the first blank line, consuming at most `limit` bytes."""
    lines = []
    while line := archive.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line.isspace():
            break
    return lines


def _parse_fields(header_lines: Iterable[bytes]) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name, unfolding continuation lines."""
    fields, name = {}, ""
    for line in (
        raw_line.rstrip().decode(errors="replace") for raw_line in header_lines
    ):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
