"""Mirrors compared by content. The files are made up for the test."""

from __future__ import annotations

import os
import random
import zlib

from scenecube.operators import verify


def test_checksums_of_parts_give_that_of_the_whole():
    data = random.Random(1).randbytes(5000)
    for cuts in ([], [0], [1, 1, 4999], [17, 1024, 3000]):
        ends = [0, *cuts, len(data)]
        parts = [data[a:b] for a, b in zip(ends, ends[1:])]
        assert verify.joined_crc32((zlib.crc32(p), len(p)) for p in parts) == zlib.crc32(data)


def test_files_that_differ_are_copied_even_with_equal_sizes(spark, tmp_path):
    source, mirror = tmp_path / "source", tmp_path / "mirror"
    bodies = {"a/same": b"x" * 900, "a/changed": b"y" * 900, "b/shorter": b"z" * 40, "b/new": b"new", "empty": b""}
    copies = {"a/same": b"x" * 900, "a/changed": b"y" * 899 + b"!", "b/shorter": b"z" * 39, "empty": b"", "only here": b"1"}
    for root, files in ((source, bodies), (mirror, copies)):
        for key, body in files.items():
            (root / key).parent.mkdir(parents=True, exist_ok=True)
            (root / key).write_bytes(body)
    os.utime(mirror / "a/changed", (2e9, 2e9))

    run = lambda name: {r.key: r for r in verify.mirror_verify(spark, str(source), str(mirror), str(tmp_path / name)).collect()}
    first = run("first")
    assert {k: r.action for k, r in first.items()} == {
        "a/same": "same", "a/changed": "changed", "b/shorter": "changed", "b/new": "new", "empty": "same"}
    for key, r in first.items():
        assert (r.size, r.source_crc32) == (len(bodies[key]), zlib.crc32(bodies[key]))
        assert r.mirror_crc32 == (zlib.crc32(copies[key]) if key in copies else None)
    assert all((mirror / key).read_bytes() == body for key, body in bodies.items())
    assert {r.action for r in run("second").values()} == {"same"}
    assert sorted(p.name for p in mirror.rglob("*") if p.is_file()) == ["changed", "empty", "new", "only here", "same", "shorter"]


def test_large_files_are_read_in_ranges(spark, tmp_path):
    body = random.Random(2).randbytes(1000)
    (tmp_path / "file").write_bytes(body)
    files = spark.createDataFrame([("file", 1000)], "key string, size long")
    assert verify.file_checksums(files, str(tmp_path), range_bytes=99).first().crc32 == zlib.crc32(body)
