-- Per header-insert upload and stripped name: first row and number of repeats.
-- Written independently of the Spark plan; runs in DuckDB over the tables as views.
WITH
u AS (
  SELECT upload_id, load_kind, replace(upper(tenant), ' ', '_') AS tcode,
         list_transform(headers, lambda h: lower(regexp_replace(h, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) AS keys
  FROM uploads WHERE load_kind IN ('header_update', 'header_insert')
),
tenants AS (SELECT DISTINCT tenant FROM wellheader),
h AS (
  SELECT r.upload_id, r.row_no, u.load_kind, u.tcode,
         CASE WHEN list_contains(u.keys, 'wellname') THEN r.wellname ELSE r.well END AS k
  FROM header_rows r JOIN u USING (upload_id)
),
keyed AS (
  SELECT upload_id, row_no, tcode, regexp_replace(k, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name FROM h
  WHERE load_kind = 'header_insert' AND k IS NOT NULL AND regexp_replace(k, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
    AND upper(regexp_replace(k, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> 'COPIAFORMATO'
)
SELECT upload_id, name AS wellname, min(row_no) AS row_no, count(*) - 1 AS repeats FROM keyed
GROUP BY upload_id, name
