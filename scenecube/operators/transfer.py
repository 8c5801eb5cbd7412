"""Distributed file copies: one task per slice of a manifest, bounded retries, status rows.

Each object is written under a temporary name next to its destination and
renamed into place when complete, so a reader never sees a partial file and a
retried task simply overwrites its own temporary file. Local copies keep holes
of sparse files (data regions are found with ``SEEK_DATA``), as ``cp`` does.
"""

from __future__ import annotations

import os
import time
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS_SCHEMA = pa.schema([
    ("src_path", pa.string()), ("dest_path", pa.string()), ("bytes", pa.int64()), ("status", pa.string()),
    ("attempts", pa.int32()), ("error", pa.string()),
])

_CHUNK = 8 << 20


def _is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file://")


def _local(path: str) -> str:
    return path[len("file://"):] if path.startswith("file://") else path


def _copy_local(src: str, dst: str) -> int:
    os.makedirs(os.path.dirname(dst) or ".", exist_ok=True)
    tmp = f"{dst}.part-{uuid.uuid4().hex[:8]}"
    size = os.path.getsize(src)
    with open(src, "rb") as fin, open(tmp, "wb") as fout:
        fd = fin.fileno()
        pos = 0
        while pos < size:
            try:
                start = os.lseek(fd, pos, os.SEEK_DATA)
            except OSError:
                break  # only a hole is left
            try:
                end = os.lseek(fd, start, os.SEEK_HOLE)
            except OSError:
                end = size
            fin.seek(start)
            fout.seek(start)
            left = end - start
            while left > 0:
                buf = fin.read(min(_CHUNK, left))
                if not buf:
                    break
                fout.write(buf)
                left -= len(buf)
            pos = end
        fout.truncate(size)
    os.replace(tmp, dst)
    return os.path.getsize(dst)


def _copy_arrow(src: str, dst: str) -> int:
    from pyarrow import fs as pafs
    sfs, spath = pafs.FileSystem.from_uri(src)
    dfs, dpath = pafs.FileSystem.from_uri(dst)
    tmp = f"{dpath}.part-{uuid.uuid4().hex[:8]}"
    dfs.create_dir(os.path.dirname(dpath), recursive=True)
    with sfs.open_input_stream(spath) as fin, dfs.open_output_stream(tmp) as fout:
        while True:
            buf = fin.read(_CHUNK)
            if not buf:
                break
            fout.write(buf)
    dfs.move(tmp, dpath)
    return dfs.get_file_info(dpath).size


def copy_one(src: str, dst: str, retries: int = 3, backoff: float = 0.5, expected: int | None = None):
    """Copy with up to ``retries`` attempts; returns (bytes, status, attempts, error).

    A copy that does not have ``expected`` bytes counts as a failed attempt.
    """
    n = last = None
    for attempt in range(1, retries + 1):
        try:
            if _is_local(src) and _is_local(dst):
                n = _copy_local(_local(src), _local(dst))
            else:
                n = _copy_arrow(src, dst)
            if expected is not None and n != expected:
                raise OSError(f"wrote {n} of {expected} bytes")
            return n, "copied", attempt, None
        except Exception as exc:  # any I/O error is retried, then reported
            last = f"{type(exc).__name__}: {exc}"
            time.sleep(backoff * attempt)
    return n, "failed", retries, last


def copy_files(manifest: DataFrame, retries: int = 3, partitions: int | None = None) -> DataFrame:
    """Copy ``src_path`` to ``dest_path`` for every manifest row; one status row each.

    ``status`` is ``copied`` when the written file has ``expected_size`` bytes
    (if given), else ``failed``. Rows are spread over tasks by destination, and
    repeated rows count once.
    """
    cols = ["src_path", "dest_path"] + (["expected_size"] if "expected_size" in manifest.columns else [])
    m = manifest.select(*cols).dropDuplicates(["dest_path"])
    m = m.repartition(partitions, "dest_path") if partitions else m.repartition("dest_path")
    has_size = "expected_size" in cols

    def run(batches):
        for batch in batches:
            d = batch.to_pydict()
            out = {k: [] for k in STATUS_SCHEMA.names}
            for i, (src, dst) in enumerate(zip(d["src_path"], d["dest_path"])):
                expected = d["expected_size"][i] if has_size else None
                n, status, attempts, err = copy_one(src, dst, retries, expected=expected)
                for k, v in zip(STATUS_SCHEMA.names, (src, dst, n, status, attempts, err)):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=STATUS_SCHEMA)

    res = m.mapInArrow(run, "src_path string, dest_path string, bytes bigint, status string, "
                            "attempts int, error string")
    return res


def source_path(root_col, key_col, source_roots: dict | None = None):
    """Where an object of ``root`` is read from: ``source_roots[root]`` or the root itself."""
    root = F.col(root_col) if isinstance(root_col, str) else root_col
    key = F.col(key_col) if isinstance(key_col, str) else key_col
    if source_roots:
        mapped = F.create_map(*[x for k, v in sorted(source_roots.items()) for x in (F.lit(k), F.lit(v))])
        base = F.coalesce(mapped[root], root)
    else:
        base = root
    return F.concat(base, F.lit("/"), key)
