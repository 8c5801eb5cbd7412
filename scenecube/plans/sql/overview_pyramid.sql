-- Overview levels of each stored stack image, keeping the top-left pixel of each 2^L block.
WITH img AS (
  SELECT DISTINCT ON (r.product, r.band) r.product, r.band, r.crs, r.transform, r.height, r.width, r.pixels, r.path,
         l.band_group, l.band_idx, l.y_chunk, l.x_chunk, l.time_chunk,
         NULLIF(substr(split_part(r.product, '_', 6), 2), '') AS tile,
         try_strptime(split_part(r.product, '_', 3), '%Y%m%dT%H%M%S') AS sensing_time
  FROM band_rasters r JOIN band_layout l ON l.band = r.band
),
gsize AS (SELECT band_group, count(*) AS size, min(time_chunk) AS time_chunk FROM band_layout GROUP BY band_group),
docs AS (
  SELECT product, xml FROM product_xml WHERE kind = 'product'
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY modified DESC, path DESC) = 1
), kept AS (
  SELECT product FROM docs
  WHERE (CASE WHEN regexp_matches(xml, '<SENSING_ORBIT_DIRECTION>')
              THEN regexp_extract(xml, '<SENSING_ORBIT_DIRECTION>([^<]*)</SENSING_ORBIT_DIRECTION>', 1) END)
        IS DISTINCT FROM 'ASCENDING'
), folders AS (
  SELECT DISTINCT regexp_extract(path, '(Sentinel-2/MSI/L1C/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+[.]SAFE)/', 1) AS folder
  FROM band_rasters
), items AS (
  SELECT product, year, month, day, tile, platform,
         CAST(row_number() OVER (PARTITION BY year, month, day ORDER BY product COLLATE "C") - 1 AS INTEGER) AS item_index
  FROM (SELECT DISTINCT regexp_extract(folder, '([^/]+)$', 1) AS product,
               CAST(split_part(folder, '/', 4) AS INTEGER) AS year, CAST(split_part(folder, '/', 5) AS INTEGER) AS month,
               CAST(split_part(folder, '/', 6) AS INTEGER) AS day,
               NULLIF(substr(split_part(regexp_extract(folder, '([^/]+)$', 1), '_', 6), 2), '') AS tile,
               NULLIF(substr(regexp_extract(folder, '([^/]+)$', 1), 3, 1), '') AS platform
        FROM folders WHERE folder <> '')
), keys AS (
  SELECT product, item_index,
         substr(tile, 1, 2) || '/' || substr(tile, 3, 1) || '/' || substr(tile, 4) || '/' || year || '/' || month || '/'
           || 'S2' || platform || '_' || tile || '_' || lpad(CAST(year AS VARCHAR), 4, '0') || lpad(CAST(month AS VARCHAR), 2, '0')
           || lpad(CAST(day AS VARCHAR), 2, '0') || '_' || item_index || '_L1C' AS scene_key
  FROM items
), complete AS (
  SELECT i.product, i.band_group FROM img i JOIN gsize s ON s.band_group = i.band_group
  GROUP BY i.product, i.band_group HAVING count(DISTINCT i.band) = min(s.size)
), stored AS (
  SELECT i.*, CAST(year(i.sensing_time) AS INTEGER) AS year, k.scene_key, k.item_index
  FROM img i JOIN complete c ON c.product = i.product AND c.band_group = i.band_group
  JOIN kept ON kept.product = i.product LEFT JOIN keys k ON k.product = i.product
),
lv AS (
  SELECT product, band, height, width, pixels, y_chunk, x_chunk, CAST(L AS INTEGER) AS level, CAST(2 ** L AS BIGINT) AS step
  FROM (SELECT *, unnest(range(1, 32)) AS L FROM stored)
  WHERE (height + CAST(2 ** (L - 1) AS BIGINT) - 1) // CAST(2 ** (L - 1) AS BIGINT) > y_chunk
     OR (width + CAST(2 ** (L - 1) AS BIGINT) - 1) // CAST(2 ** (L - 1) AS BIGINT) > x_chunk
)
SELECT product, band, level, CAST((height + step - 1) // step AS INTEGER) AS h, CAST((width + step - 1) // step AS INTEGER) AS w,
       flatten(list_transform(range((height + step - 1) // step), lambda rr:
         list_transform(range((width + step - 1) // step), lambda cc: pixels[rr * step * width + cc * step + 1]))) AS pixels
FROM lv
