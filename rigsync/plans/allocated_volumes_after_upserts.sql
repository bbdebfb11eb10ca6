-- sumdailyproduction after upserting the allocated rows of every routed production
-- upload by (tenant, entityid, docdate), the row last by (received_at, upload_id,
-- row_no) winning; written independently of the Spark plan. DuckDB, tables as views.
WITH
u AS (
  SELECT upload_id, received_at,
         replace(upper(tenant), ' ', '_') AS tenant,
         list_transform(headers, lambda h: regexp_replace(h, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS keys,
         (size_bytes <= 52428800
          AND file_name IS NOT NULL
          AND regexp_replace(file_name, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
          AND ends_with(lower(file_name), '.xlsx')
          AND coalesce(starts_with(hex(signature), '504B0304'), false)) AS admitted
  FROM uploads WHERE load_kind = 'production'
),
tenants AS (SELECT DISTINCT tenant FROM wellheader),
dim AS (
  SELECT tenant, wellname, max(entityid) AS entityid
  FROM wellheader WHERE entityid IS NOT NULL GROUP BY tenant, wellname
),
r AS (
  SELECT DISTINCT p.upload_id, p.row_no, p.wellname, p.docdate, p.oil, p.water, p.gas,
         p.tubingpressure, p.casingpressure, p.origin, p.date_cells
  FROM production_rows p
),
s AS (
  SELECT r.*,
    regexp_replace(r.docdate, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS d,
    coalesce(upper(regexp_replace(r.wellname, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'COPIAFORMATO', false) AS marker,
    replace(regexp_replace(r.oil, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS n_oil,
    replace(regexp_replace(r.water, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS n_water,
    replace(regexp_replace(r.gas, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS n_gas,
    replace(regexp_replace(r.tubingpressure, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS n_tp,
    replace(regexp_replace(r.casingpressure, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS n_cp
  FROM r
),
typed AS (
  SELECT upload_id, row_no, wellname, origin, marker,
    CASE
      WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d AS DATE)
      WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN CAST(try_cast(replace(d, 'T', ' ') AS TIMESTAMP) AS DATE)
      WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_cast(regexp_extract(d, '([0-9]+)/([0-9]+)/([0-9]+)', 3) || '-' ||
                      lpad(regexp_extract(d, '([0-9]+)/([0-9]+)/([0-9]+)', 1), 2, '0') || '-' ||
                      lpad(regexp_extract(d, '([0-9]+)/([0-9]+)/([0-9]+)', 2), 2, '0') AS DATE)
    END AS docdate,
    CASE WHEN list_contains(date_cells, 'oil')
           THEN (epoch(try_cast(oil AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0
         WHEN regexp_full_match(n_oil, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n_oil AS DOUBLE) END AS oil,
    CASE WHEN list_contains(date_cells, 'water')
           THEN (epoch(try_cast(water AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0
         WHEN regexp_full_match(n_water, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n_water AS DOUBLE) END AS water,
    CASE WHEN list_contains(date_cells, 'gas')
           THEN (epoch(try_cast(gas AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0
         WHEN regexp_full_match(n_gas, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n_gas AS DOUBLE) END AS gas,
    CASE WHEN list_contains(date_cells, 'tubingpressure')
           THEN (epoch(try_cast(tubingpressure AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0
         WHEN regexp_full_match(n_tp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n_tp AS DOUBLE) END AS tubingpressure,
    CASE WHEN list_contains(date_cells, 'casingpressure')
           THEN (epoch(try_cast(casingpressure AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0
         WHEN regexp_full_match(n_cp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n_cp AS DOUBLE) END AS casingpressure
  FROM s
),
rows_ AS (
  SELECT t.*, u.tenant, u.received_at,
         CASE WHEN NOT t.marker THEN dim.entityid END AS entityid
  FROM typed t JOIN u USING (upload_id)
  LEFT JOIN dim ON dim.tenant = u.tenant AND dim.wellname = t.wellname
),
src AS (
  SELECT tenant, entityid, docdate, oil, gas, water, received_at, upload_id, row_no
  FROM rows_
  WHERE tenant IN (SELECT tenant FROM tenants)
    AND origin = 'allocated' AND entityid IS NOT NULL AND docdate IS NOT NULL
),
winners AS (
  SELECT tenant, entityid, docdate, oil, gas, water
  FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, entityid, docdate
                                 ORDER BY received_at DESC, upload_id DESC, row_no DESC) AS rn
    FROM src
  ) WHERE rn = 1
)
SELECT s.tenant, s.entityid, s.docdate, s.oil, s.gas, s.water FROM sumdailyproduction s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.tenant = s.tenant AND w.entityid = s.entityid
                  AND w.docdate = s.docdate)
UNION ALL
SELECT * FROM winners
