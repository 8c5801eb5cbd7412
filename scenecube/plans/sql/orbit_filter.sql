-- Products whose orbit direction is not exactly ASCENDING (a missing direction is kept).
WITH d AS (
  SELECT product, xml FROM product_xml WHERE kind = 'product'
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY modified DESC, path DESC) = 1
), o AS (
  SELECT product,
         CASE WHEN regexp_matches(xml, '<SENSING_ORBIT_DIRECTION>')
              THEN regexp_extract(xml, '<SENSING_ORBIT_DIRECTION>([^<]*)</SENSING_ORBIT_DIRECTION>', 1) END AS orbit_direction
  FROM d
)
SELECT product, orbit_direction FROM o WHERE orbit_direction IS DISTINCT FROM 'ASCENDING'
