-- Orbit direction, spectral band count and processing baseline of each product's latest product document.
WITH d AS (
  SELECT product, xml FROM product_xml WHERE kind = 'product'
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY modified DESC, path DESC) = 1
)
SELECT product,
       CASE WHEN regexp_matches(xml, '<SENSING_ORBIT_DIRECTION>')
            THEN regexp_extract(xml, '<SENSING_ORBIT_DIRECTION>([^<]*)</SENSING_ORBIT_DIRECTION>', 1) END AS orbit_direction,
       CAST(len(regexp_extract_all(xml, '<Spectral_Information[ >]')) AS INTEGER) AS n_spectral,
       CASE WHEN regexp_matches(xml, '<PROCESSING_BASELINE>')
            THEN regexp_extract(xml, '<PROCESSING_BASELINE>([^<]*)</PROCESSING_BASELINE>', 1) END AS baseline
FROM d
