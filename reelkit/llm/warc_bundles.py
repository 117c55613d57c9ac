"""Write web records to seekable Zstandard WARC bundles, and read single records back.

A bundle is a ``.warc.zst`` file of independent frames, each with a group of WARC records,
and ends with a seek table in a skippable frame (the Zstandard seekable format), so ordinary
tools read it too. An index maps each record to its frame and the offset within the frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.storage import stored
from reelkit.session import work_dir
from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

FRAME_BYTES = 1 << 20  # of records in a frame, at least, except in the last one
BUNDLE_BYTES = 1 << 30  # of frames in a file before the next file begins
LEAST_SHARED_BYTES = 1000  # payloads from this size on are stored once
SKIPPABLE_MAGIC, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
RECORD_DATE = "2026-01-01T00:00:00Z"
INDEX_SCHEMA = ("record_id long, file string, frame_start long, frame_bytes long, offset long, length long, "
                "record_type string, refers_to long")


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme of the file system that Spark reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


def warc_record(record_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, is_revisit: bool,
                payload_bytes: int, date: str = RECORD_DATE) -> bytes:
    """One WARC/1.1 record; a revisit has the digest and size of its payload, and no content."""
    one_line = " ".join((url or "").split())
    fields = [("WARC-Type", "revisit" if is_revisit else "response"), ("WARC-Record-ID", f"<urn:record:{record_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", one_line), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("X-Payload-Length", str(payload_bytes))]
    if is_revisit:
        fields += [("WARC-Refers-To", f"<urn:record:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        payload = b""
    fields += [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and content of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


class BundleWriter:
    """Appends records to one bundle file; ``entries`` has (frame start, frame bytes, offset, length) of each."""

    def __init__(self, path: str, frame_bytes: int = FRAME_BYTES):
        system, inner = _file_system(path)
        system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.path, self.frame_bytes, self.size = path, frame_bytes, 0
        self.out, self.compressor = system.open_output_stream(inner, compression=None), zstandard.ZstdCompressor()
        self.waiting, self.waiting_bytes = [], 0
        self.frames: list[tuple[int, int]] = []
        self.entries: list[tuple[int, int, int, int]] = []

    def add(self, record: bytes) -> None:
        self.waiting.append(record)
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        if not self.waiting:
            return
        frame = self.compressor.compress(b"".join(self.waiting))
        self.out.write(frame)
        offset = 0
        for record in self.waiting:
            self.entries.append((self.size, len(frame), offset, len(record)))
            offset += len(record)
        self.frames.append((len(frame), offset))
        self.size += len(frame)
        self.waiting, self.waiting_bytes = [], 0

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()


def read_seek_table(data: bytes) -> list[tuple[int, int]]:
    """(compressed, decompressed) bytes of each frame of a bundle, from its last bytes."""
    frames, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEK_MAGIC:
        raise ValueError("no seek table at the end")
    return list(struct.iter_unpack("<II", data[len(data) - 9 - 8 * frames:-9]))


def _write_bundles(folder: str, frame_bytes: int, bundle_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, ids = None, []

        def finished() -> pa.RecordBatch:
            writer.close()
            columns = [*zip(*[(i, writer.path, *entry, kind, to) for (i, kind, to), entry in zip(ids, writer.entries)])]
            types = (pa.int64(), pa.string(), *[pa.int64()] * 4, pa.string(), pa.int64())
            names = ["record_id", "file", "frame_start", "frame_bytes", "offset", "length", "record_type", "refers_to"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in (
                    "id", "url", "payload", "digest", "refers_to", "is_revisit", "payload_bytes")]):
                if writer is None:  # a name of its own for each attempt; only files of successful tasks get into the index
                    writer, ids = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_bytes), []
                writer.add(warc_record(*row))
                ids.append((row[0], "revisit" if row[5] else "response", row[4]))
                if writer.size >= bundle_bytes:
                    yield finished()
                    writer = None
        if writer is not None:
            yield finished()
    return write


def _repeated_responses(rows: DataFrame) -> DataFrame:
    """Repeated rows of one id and payload: one of each brings the payload, and the others refer to it."""
    key = ["digest", "id", "payload_bytes"]
    urls = rows.groupBy(*key, "url").agg(F.count("*").alias("times"), F.max("payload").alias("payload"))
    found = urls.groupBy(*key).agg(F.min(F.struct("url")).alias("chosen"), F.collect_list(F.struct("url", "times")).alias("urls"),
                                   F.max("payload").alias("payload"))
    others = F.flatten(F.transform("urls", lambda u: F.array_repeat(
        u["url"], (u["times"] - F.when(u["url"].eqNullSafe(F.col("chosen.url")), 1).otherwise(0)).cast("int"))))
    return found.select(*key, F.col("chosen.url").alias("url"), "payload", F.lit(None).cast("long").alias("refers_to"),
                        F.lit(False).alias("is_revisit")).unionByName(
        found.select(*key, F.explode(others).alias("url"), F.lit(b"").alias("payload"), F.col("id").alias("refers_to"),
                     F.lit(True).alias("is_revisit")))


def write_bundles(pages: DataFrame, folder: str | None = None, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write a record for each row and return the index, one row for each record.

    Payloads are texts in UTF-8, null as an empty one. Of records with equal payloads of at least
    LEAST_SHARED_BYTES, one with the largest id is a response and the others are revisits that refer
    to it; so is all but one of its own repeated rows. Null ids count as smallest. Without ``folder`` the
    bundles go to the session's shared folder. Other columns aren't read.
    """
    spark = pages.sparkSession
    folder = _qualified(spark, folder or work_dir(spark, "llm/bundles"))
    payload = F.encode(F.coalesce(F.col(payload_column), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    by_id = (rows.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("digest", "id")
             .agg(F.count("*").alias("times")))
    shared = stored(by_id.groupBy("digest").agg(F.max(F.struct("id", "times")).alias("first"), F.sum("times").alias("n"))
                    .where("n > 1").select("digest", "first"), "shared_payloads")
    marked = rows.join(shared, "digest", "left")
    is_first = F.col("first").isNotNull() & F.col("id").eqNullSafe(F.col("first.id"))
    repeated = is_first & (F.col("first.times") > 1)
    revisit = F.col("first").isNotNull() & ~is_first
    dealt = marked.where(~repeated).withColumns(
        {"refers_to": F.when(revisit, F.col("first.id")), "is_revisit": revisit}).withColumn(
        "payload", F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))).drop("first")
    if not shared.where("first.times > 1").isEmpty():
        dealt = dealt.unionByName(_repeated_responses(marked.where(repeated)))
    return stored(dealt.mapInArrow(_write_bundles(folder, frame_bytes, bundle_bytes), INDEX_SCHEMA), "bundle_index")


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened = last = data = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["file"] != opened:
                system, inner = _file_system(row["file"])
                source, opened, last = system.open_input_file(inner), row["file"], None
            if row["frame_start"] != last:
                source.seek(row["frame_start"])
                data = zstandard.ZstdDecompressor().decompress(source.read(row["frame_bytes"]))
                last = row["frame_start"]
            fields, content = parse_record(data[row["offset"]:row["offset"] + row["length"]])
            is_revisit = fields["WARC-Type"] == "revisit"
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if not is_revisit and hashlib.sha1(content).hexdigest() != digest:
                raise ValueError(f"record {row['record_id']} in {row['file']} doesn't match its digest")
            out.append((row["record_id"], fields["WARC-Type"], fields["WARC-Target-URI"], None if is_revisit else content,
                        int(fields["X-Payload-Length"]), digest, row["refers_to"]))
        names = ["record_id", "record_type", "url", "payload", "payload_bytes", "payload_digest", "refers_to"]
        types = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)


def read_records(index: DataFrame) -> DataFrame:
    """The records of an index or of any rows chosen from it; only their frames are read.

    Every payload is compared with its digest; a difference is an error.
    """
    return index.mapInArrow(_read_records, "record_id long, record_type string, url string, payload binary, "
                                           "payload_bytes long, payload_digest string, refers_to long")
