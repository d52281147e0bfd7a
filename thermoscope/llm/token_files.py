"""Token files: an independent Zstandard frame for each document, with a trailing seek table.

A file is a valid ``.zst`` stream in the seekable format. Every document is one
frame with its own content checksum. A skippable frame with the document ids
follows, then the seek table with the sizes and the XXH64 checksum of each frame,
so a reader fetches and decompresses only the documents that it wants.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
FOOTER, FOOTER_BYTES = "<IBI", 9
ENTRY = np.dtype([("compressed", "<u4"), ("content", "<u4"), ("checksum", "<u4")])
IDS = np.dtype([("id", "<i8"), ("known", "u1")])
FILE = "name string, file_no long, first_id long, n_documents long, n_tokens long, n_bytes long"


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def skippable(content: bytes) -> bytes:
    return struct.pack("<II", SKIPPABLE, len(content)) + content


class FileWriter:
    """Writes one token file; it has its final name only once it is complete."""

    def __init__(self, files: fs.FileSystem, path: str, attempt: str, level: int):
        self.files, self.path, self.part = files, path, f"{path}.{attempt}"
        self.out = files.open_output_stream(self.part)
        self.frames: list[tuple[int, int, int]] = []
        self.ids: list[tuple[int, bool]] = []
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.n_bytes = self.n_tokens = 0

    def _write(self, frame: bytes, content: bytes) -> None:
        self.frames.append((len(frame), len(content), checksum(content)))
        self.n_bytes += self.out.write(frame)

    def add(self, doc_id: int | None, content: bytes) -> None:
        self._write(self.compressor.compress(content), content)
        self.ids.append((doc_id or 0, doc_id is not None))
        self.n_tokens += len(content) // 4

    def close(self) -> None:
        self._write(skippable(np.array(self.ids, IDS).tobytes()), b"")
        table = np.array(self.frames, ENTRY).tobytes() + struct.pack(FOOTER, len(self.frames), CHECKSUMS, SEEKABLE)
        self.n_bytes += self.out.write(skippable(table))
        self.out.close()
        self.files.move(self.part, self.path)


class FileReader:
    """Reads the documents of one token file, all or only those asked for."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.path, self.data = path, files.open_input_file(path)
        size = self.data.size()
        n, _, magic = struct.unpack(FOOTER, self.data.read_at(FOOTER_BYTES, size - FOOTER_BYTES))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        length = n * ENTRY.itemsize
        self.frames = np.frombuffer(self.data.read_at(length, size - FOOTER_BYTES - length), ENTRY)
        self.ends = np.cumsum(self.frames["compressed"], dtype=np.int64)
        self.starts = self.ends - self.frames["compressed"]
        ids = np.frombuffer(self._frame(n - 1)[8:], IDS)
        self.doc_ids = [int(i) if known else None for i, known in ids]

    def _frame(self, k: int) -> bytes:
        return self.data.read_at(int(self.frames["compressed"][k]), int(self.starts[k]))

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int | None, bytes]]:
        """(place in the file, document id, ids as bytes), each checked against its checksums."""
        keep = None if wanted is None else set(wanted)
        decompressor = zstandard.ZstdDecompressor()
        for k, doc_id in enumerate(self.doc_ids):
            if keep is None or doc_id in keep:
                content = decompressor.decompress(self._frame(k))
                if checksum(content) != self.frames["checksum"][k]:
                    raise ValueError(f"{self.path}: document {doc_id} fails its checksum")
                yield k, doc_id, content

    def tokens_before(self) -> np.ndarray:
        """For each document, the number of ids before it in the file."""
        counts = self.frames["content"][:-1].astype(np.int64) // 4
        return np.cumsum(counts) - counts


def located(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder given as a path or URI."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(
    documents: DataFrame,
    folder: str,
    encode,
    doc_id: str = "doc_id",
    text: str = "text",
    max_file_bytes: int = 256 << 20,
    level: int = 3,
) -> None:
    """Writes the ids of all documents to token files in ``folder``, in ascending ``doc_id`` order.

    ``encode`` makes, inside a task, a function from an iterator of texts to one of
    their ids as bytes. ``folder`` must be new and reachable by all executors. The
    text, not its ids, is range-partitioned, so each is encoded once. Documents
    without an id come first; repeated ids are kept side by side; an empty table
    gives no file. A task that runs again writes the same files under the same names.
    The folder ``files`` in it lists them as Parquet (see ``token_files``).
    """
    files, base = located(folder)
    files.create_dir(base)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        out, to = [], None
        files, base = located(folder)

        def finish(writer: FileWriter) -> None:
            writer.close()
            first, known = writer.ids[0]
            file_no = (task.partitionId() << 32) + len(out)
            out.append((writer.path.rpartition("/")[2], file_no, first if known else None, len(writer.ids), writer.n_tokens, writer.n_bytes))

        encoded = encode()
        for b in batches:
            texts = b.column(1).to_pylist()
            for key, content in zip(b.column(0).to_pylist(), encoded(texts)):
                if to is None:
                    path = f"{base}/tokens-{task.partitionId():06d}-{len(out):04d}.zst"
                    to = FileWriter(files, path, f"attempt-{task.taskAttemptId()}", level)
                to.add(key, content)
                if to.n_bytes >= max_file_bytes:
                    finish(to)
                    to = None
        if to is not None:
            finish(to)
        if out:
            types = [pa.string(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)],
                ["name", "file_no", "first_id", "n_documents", "n_tokens", "n_bytes"],
            )

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    written = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(write, FILE)
    written.write.parquet(f"{folder}/files")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each file: name, file_no, first_id, n_documents, n_tokens, n_bytes, start_token.

    ``start_token`` is the number of ids in all files before. One short row stands
    for up to hundreds of megabytes of ids, so one ordered window holds them all.
    """
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    listed = spark.read.schema(FILE).parquet(f"{folder}/files")
    return listed.withColumn("start_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str, tasks: int, wanted: list[int] | None = None) -> DataFrame:
    """The documents of all token files in ``folder``, read in ``tasks`` parallel tasks.

    Returns doc_id, start (the ids of all documents before it) and ids (bytes).
    With ``wanted``, only those documents are fetched and decompressed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(zip(*rows), [pa.int64(), pa.int64(), pa.binary()])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["doc_id", "start", "ids"])

        files, base = located(folder)
        for b in batches:
            for name, start in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                reader = FileReader(files, f"{base}/{name}")
                before, rows, held = reader.tokens_before(), [], 0
                for k, doc_id, content in reader.documents(wanted):
                    rows.append((doc_id, start + int(before[k]), content))
                    held += len(content)
                    if held >= 8 << 20:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    # by number, as the few short rows would else be dealt to one task
    files = token_files(spark, folder).select("name", "start_token").repartition(tasks, "name")
    return files.mapInArrow(read, "doc_id long, start long, ids binary")
