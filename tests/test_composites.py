"""Statistics and composites of small cubes against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from scenecube.operators import composites

SCHEMA = "tile string, sensing_time timestamp, band string, cy int, cx int, h int, w int, pixels array<int>"


def _planes():
    draw = random.Random(5)
    rows = []
    for day in range(0, 400, 23):
        when = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        for band in ("B02", "B03"):
            h, w = draw.choice([(3, 4), (2, 5), (4, 2)])
            rows.append(("35VLH", when, band, 0, 1, h, w, [draw.choice([0, 0, 7, 65535, draw.randrange(999)]) for _ in range(h * w)]))
    rows.append(("35VLH", when, "B10", 0, 0, 1, 2, [0, 0]))
    return rows


def test_band_statistics(spark):
    values = defaultdict(list)
    for row in _planes():
        values[row[2]] += row[7]
    got = {r.band: r for r in composites.band_statistics(spark.createDataFrame(_planes(), SCHEMA)).collect()}
    assert set(got) == set(values)
    for band, all_values in values.items():
        valid, r = sorted(v for v in all_values if v), got[band]
        assert (r.valid_pixels, r.nodata_pixels) == (len(valid), all_values.count(0))
        if not valid:
            assert set(r[3:]) == {None}
            continue
        mean = sum(valid) / len(valid)
        assert (r.min_value, r.max_value) == (valid[0], valid[-1]) and r["mean"] == pytest.approx(mean)
        assert r.std == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in valid) / len(valid)))
        assert [r.p02, r.p50, r.p98] == [valid[-(-k * len(valid) // 100) - 1] for k in (2, 50, 98)]


@pytest.mark.parametrize("strip", [1, 10, 1 << 16])
def test_quarterly_medians(spark, monkeypatch, strip):
    monkeypatch.setattr(composites, "STRIP_PIXELS", strip)
    groups = defaultdict(list)
    for tile, when, band, cy, cx, h, w, pixels in _planes():
        groups[dt.date(when.year, (when.month - 1) // 3 * 3 + 1, 1), band].append((h, w, pixels))
    got = {(r.quarter, r.band): r for r in composites.quarterly_medians(spark.createDataFrame(_planes(), SCHEMA)).collect()}
    assert set(got) == set(groups)
    for key, planes in groups.items():
        r, height, width = got[key], max(p[0] for p in planes), max(p[1] for p in planes)
        assert (r.n_scenes, r.h, r.w) == (len(planes), height, width)
        for i in range(height * width):
            y, x = divmod(i, width)
            valid = sorted(v for h, w, p in planes if y < h and x < w for v in [p[y * w + x]] if v)
            assert r.n_valid[i] == len(valid) and r.pixels[i] == (valid[(len(valid) + 1) // 2 - 1] if valid else 0)


def test_empty_cube(spark):
    planes = spark.createDataFrame([], SCHEMA)
    assert composites.band_statistics(planes).count() == composites.quarterly_medians(planes).count() == 0
