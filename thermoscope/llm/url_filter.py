"""URL filters: lists of hosts and paths in memory-mapped, sorted arrays of digests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.token_files import located

SEED = 42
PART = pa.schema([("digest", pa.int64()), ("entry", pa.large_string()), ("verdict", pa.string())])


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def write_url_list(entries: DataFrame, folder: str) -> None:
    """Writes a list of (host, path, verdict) to a new ``folder`` that all executors can read.

    Each file holds a range of the 64-bit digests in order, beside the entries
    themselves. Null hosts are left out and a null path is empty; if an entry is
    there with several verdicts, the first in the alphabet counts.
    """
    files, base = located(folder)
    files.create_dir(base)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        files, base = located(folder)
        table, task = pa.Table.from_batches(rows), TaskContext.get()
        lengths = sorted(set(table.column("path_length").to_pylist()))
        schema = PART.with_metadata({"path_lengths": ",".join(map(str, lengths))})
        path = f"{base}/part-{task.partitionId():06d}.arrow"
        with files.open_output_stream(f"{path}.{task.taskAttemptId()}") as out, pa.ipc.new_file(out, schema) as to:
            to.write_table(pa.table([table.column(n).cast(schema.field(n).type) for n in PART.names], schema).combine_chunks())
        files.move(f"{path}.{task.taskAttemptId()}", path)
        yield pa.RecordBatch.from_pydict({"n": pa.array([table.num_rows], pa.int64())})

    path = F.coalesce("path", F.lit(""))
    rows = entries.where(F.col("host").isNotNull()).select(F.concat("host", path).alias("entry"), "verdict", F.length(path).alias("path_length"))
    rows = rows.groupBy("entry", "path_length").agg(F.min("verdict").alias("verdict"))
    rows = rows.select(F.xxhash64("entry").alias("digest"), "entry", "verdict", "path_length")
    rows.repartitionByRange("digest").sortWithinPartitions("digest").mapInArrow(write, "n long").agg(F.sum("n")).collect()


class UrlList:
    """A written list, its files memory-mapped where they lie in a mounted folder."""

    def __init__(self, folder: str):
        files, base = located(folder)
        paths = [f.path for f in files.get_file_info(fs.FileSelector(base)) if f.path.endswith(".arrow")]
        local = isinstance(files, fs.LocalFileSystem)
        tables = [pa.ipc.open_file(pa.memory_map(p) if local else files.open_input_file(p)).read_all() for p in paths]
        self.parts = sorted(((t.column("digest").chunk(0).to_numpy(), t) for t in tables), key=lambda part: part[0][0])
        self.first = np.array([digests[0] for digests, _ in self.parts], np.int64)
        self.path_lengths = sorted({int(n) for t in tables for n in t.schema.metadata[b"path_lengths"].split(b",")})

    def find(self, entries: list[str]) -> list[str | None]:
        """The verdict on each entry, or None; a digest counts only if the stored entry is the same text."""
        out: list[str | None] = [None] * len(entries)
        wanted = np.array([xxhash.xxh64_intdigest(e.encode("utf-8", "surrogatepass"), SEED) for e in entries], np.uint64).view(np.int64)
        for k, (digests, table) in enumerate(self.parts):
            last = self.first[k + 1] if k + 1 < len(self.parts) else None
            own = np.flatnonzero((wanted >= self.first[k]) & ((wanted <= last) if last is not None else True))
            low, high = (np.searchsorted(digests, wanted[own], side) for side in ("left", "right"))
            for i in np.flatnonzero(high > low):
                for at in range(int(low[i]), int(high[i])):
                    if table.column("entry")[at].as_py() == entries[own[i]]:
                        out[own[i]] = table.column("verdict")[at].as_py()
        return out


def url_verdict(host: Column | str, path: Column | str, folder: str) -> Column:
    """Struct column (entry, verdict) of the longest entry in the list at ``folder`` that fits; else null.

    An entry fits its host and all subdomains of it, if the path starts with the
    entry's. A null host or path is taken as empty.
    """

    @F.arrow_udf("entry string, verdict string")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = UrlList(folder)
        for hosts, paths in batches:
            probes: dict[str, None] = {}
            each = []
            for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
                labels, path = (host or "").split("."), path or ""
                starts = [path[:n] for n in known.path_lengths if n <= len(path)]
                each.append([".".join(labels[i:]) + start for i in range(len(labels)) for start in starts])
                probes.update(dict.fromkeys(each[-1]))
            verdicts = dict(zip(probes, known.find(list(probes))))
            best = [max((e for e in tried if verdicts[e] is not None), key=len, default=None) for tried in each]
            yield pa.StructArray.from_arrays(
                [pa.array(best, pa.string()), pa.array([verdicts.get(b) for b in best], pa.string())],
                ["entry", "verdict"],
                mask=pa.array([b is None for b in best], pa.bool_()),
            )

    return judge(host, path)
