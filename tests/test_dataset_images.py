"""Images that a dataset is built from are chosen without moving their pixels."""

from __future__ import annotations

from scenecube.plans import dataset
from scenecube.sources import rasters as R


def test_images_of_copied_products_keep_their_place(spark, tmp_path):
    images = spark.range(6).selectExpr("concat('p', id % 3) AS product", "'B02' AS band", "array(1, 2) AS pixels")
    images.write.parquet(str(tmp_path / "images"))
    products = spark.createDataFrame([("p0",), ("p2",), ("p9",)], "product string")
    found = dataset.images_of(spark.read.parquet(str(tmp_path / "images")), products)
    assert R.has_row_identity(found)  # so copies are found without a shuffle of pixels
    assert found.columns == images.columns and found.count() == 4
    assert sorted(r.product for r in R.unique_images(found).collect()) == ["p0", "p2"]
