-- One row per product and spectral band of the latest product documents: padded name, wavelengths and units.
WITH d AS (
  SELECT product, xml FROM product_xml WHERE kind = 'product'
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY modified DESC, path DESC) = 1
), e AS (
  SELECT product, unnest(regexp_extract_all(xml, '<Spectral_Information[ >].*?</Spectral_Information>')) AS el FROM d
), s AS (
  SELECT product, regexp_extract(el, 'physicalBand="([^"]*)"', 1) AS raw_band,
         NULLIF(regexp_extract(el, '<MIN( unit="([^"]*)")?>([^<]*)</MIN>', 2), '') AS min_unit,
         NULLIF(regexp_extract(el, '<MAX( unit="([^"]*)")?>([^<]*)</MAX>', 2), '') AS max_unit,
         regexp_extract(el, '<MIN( unit="[^"]*")?>([^<]*)</MIN>', 2) AS min_text,
         regexp_extract(el, '<MAX( unit="[^"]*")?>([^<]*)</MAX>', 2) AS max_text
  FROM e
), b AS (
  SELECT *, CASE WHEN length(raw_band) = 2 THEN substr(raw_band, 1, 1) || '0' || substr(raw_band, 2, 1) ELSE raw_band END AS band
  FROM s
)
SELECT product, band, try_cast(min_text AS DOUBLE) AS min_wavelength, try_cast(max_text AS DOUBLE) AS max_wavelength,
       min_unit, max_unit, min_text, max_text
FROM b
