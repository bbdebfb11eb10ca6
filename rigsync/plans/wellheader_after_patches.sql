-- wellheader after patching it from every header-update upload in arrival order: each
-- master column takes the last valid filled-in cell of an applied file for its tenant and
-- exact well name. Written independently of the Spark plan; runs in DuckDB.
WITH
u AS (
  SELECT upload_id, received_at, replace(upper(tenant), ' ', '_') AS tcode, (size_bytes <= 52428800 AND file_name IS NOT NULL AND regexp_replace(file_name, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' AND ends_with(lower(file_name), '.xlsx') AND coalesce(starts_with(hex(signature), '504B0304'), false)) AS admitted,
         list_transform(headers, lambda h: lower(regexp_replace(h, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) AS keys
  FROM uploads WHERE load_kind = 'header_update'
),
ua AS (
  SELECT *, CASE WHEN list_contains(keys, 'wellname') THEN keys
                 ELSE list_transform(keys, lambda k: CASE WHEN k = 'well' THEN 'wellname' ELSE k END) END AS cols
  FROM u
),
h AS (
  SELECT h.*, ua.tcode, ua.received_at, ua.cols,
         CASE WHEN list_contains(ua.keys, 'wellname') THEN h.wellname ELSE h.well END AS k
  FROM header_rows h JOIN ua USING (upload_id)
),
pr AS (
  SELECT upload_id, row_no, tcode, received_at, k AS wname,
    CASE WHEN list_contains(cols, 'id') AND h.id IS NOT NULL AND regexp_replace(h.id, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' THEN h.id END AS p_id,
    CASE WHEN list_contains(cols, 'uwi') AND h.uwi IS NOT NULL AND regexp_replace(h.uwi, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' THEN h.uwi END AS p_uwi,
    CASE WHEN list_contains(cols, 'entityid') AND h.entityid IS NOT NULL AND regexp_replace(h.entityid, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' THEN h.entityid END AS p_entityid,
    CASE WHEN list_contains(cols, 'field') AND h.field IS NOT NULL AND regexp_replace(h.field, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' THEN h.field END AS p_field,
    CASE WHEN list_contains(cols, 'apinum') AND h.apinum IS NOT NULL AND regexp_replace(h.apinum, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' THEN h.apinum END AS p_apinum,
    CASE WHEN list_contains(cols, 'depth') AND h.depth IS NOT NULL AND regexp_replace(h.depth, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' THEN h.depth END AS p_depth,
    CASE WHEN list_contains(cols, 'well_creation_date') AND h.well_creation_date IS NOT NULL AND regexp_replace(h.well_creation_date, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' THEN h.well_creation_date END AS p_well_creation_date,
    CASE WHEN list_contains(cols, 'realtime_frequency') AND h.realtime_frequency IS NOT NULL AND regexp_replace(h.realtime_frequency, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' THEN h.realtime_frequency END AS p_realtime_frequency,
    CASE WHEN list_contains(cols, 'status') AND h.status IS NOT NULL AND regexp_replace(h.status, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' THEN h.status END AS p_status,
    CASE WHEN list_contains(cols, 'lat') AND h.lat IS NOT NULL AND regexp_replace(h.lat, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' THEN h.lat END AS p_lat,
    CASE WHEN list_contains(cols, 'lon') AND h.lon IS NOT NULL AND regexp_replace(h.lon, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' THEN h.lon END AS p_lon
  FROM h WHERE k IS NOT NULL AND NOT coalesce(upper(regexp_replace(k, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'COPIAFORMATO', false)
),
pt AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(p_id, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(p_id, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS t_id,
    p_uwi AS t_uwi,
    CASE WHEN regexp_full_match(regexp_replace(p_entityid, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(p_entityid, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS t_entityid,
    p_field AS t_field,
    p_apinum AS t_apinum,
    CASE WHEN regexp_full_match(regexp_replace(p_depth, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(p_depth, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS t_depth,
    CASE WHEN regexp_full_match(regexp_replace(p_well_creation_date, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(regexp_replace(p_well_creation_date, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DATE) WHEN regexp_full_match(regexp_replace(p_well_creation_date, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_cast(replace(regexp_replace(p_well_creation_date, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'T', ' ') AS TIMESTAMP) AS DATE) WHEN regexp_full_match(regexp_replace(p_well_creation_date, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_cast(regexp_extract(regexp_replace(p_well_creation_date, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([0-9]+)/([0-9]+)/([0-9]+)', 3) || '-' || lpad(regexp_extract(regexp_replace(p_well_creation_date, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([0-9]+)/([0-9]+)/([0-9]+)', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(p_well_creation_date, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([0-9]+)/([0-9]+)/([0-9]+)', 2), 2, '0') AS DATE) END AS t_well_creation_date,
    CASE WHEN regexp_full_match(regexp_replace(p_realtime_frequency, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(p_realtime_frequency, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS INTEGER) END AS t_realtime_frequency,
    p_status AS t_status,
    CASE WHEN regexp_full_match(regexp_replace(p_lat, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(p_lat, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS t_lat,
    CASE WHEN regexp_full_match(regexp_replace(p_lon, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(p_lon, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS t_lon
  FROM pr
),
files AS (
  SELECT ua.upload_id FROM ua
  WHERE ua.admitted AND ua.tcode IN (SELECT tenant FROM wellheader)
    AND list_contains(ua.cols, 'wellname')
    AND EXISTS (SELECT 1 FROM pt WHERE pt.upload_id = ua.upload_id)
    AND list_has_any(ua.cols, ['id', 'uwi', 'entityid', 'field', 'apinum', 'depth', 'well_creation_date', 'realtime_frequency', 'status', 'lat', 'lon'])
    AND NOT EXISTS (SELECT 1 FROM pt WHERE pt.upload_id = ua.upload_id AND ((p_id IS NOT NULL AND t_id IS NULL) OR (p_uwi IS NOT NULL AND t_uwi IS NULL) OR (p_entityid IS NOT NULL AND t_entityid IS NULL) OR (p_field IS NOT NULL AND t_field IS NULL) OR (p_apinum IS NOT NULL AND t_apinum IS NULL) OR (p_depth IS NOT NULL AND t_depth IS NULL) OR (p_well_creation_date IS NOT NULL AND t_well_creation_date IS NULL) OR (p_realtime_frequency IS NOT NULL AND t_realtime_frequency IS NULL) OR (p_status IS NOT NULL AND t_status IS NULL) OR (p_lat IS NOT NULL AND t_lat IS NULL) OR (p_lon IS NOT NULL AND t_lon IS NULL)))
),
p AS (
  SELECT tcode, wname,
    arg_max(t_id, (received_at, upload_id, row_no)) FILTER (WHERE t_id IS NOT NULL) AS n_id,
    arg_max(t_uwi, (received_at, upload_id, row_no)) FILTER (WHERE t_uwi IS NOT NULL) AS n_uwi,
    arg_max(t_entityid, (received_at, upload_id, row_no)) FILTER (WHERE t_entityid IS NOT NULL) AS n_entityid,
    arg_max(t_field, (received_at, upload_id, row_no)) FILTER (WHERE t_field IS NOT NULL) AS n_field,
    arg_max(t_apinum, (received_at, upload_id, row_no)) FILTER (WHERE t_apinum IS NOT NULL) AS n_apinum,
    arg_max(t_depth, (received_at, upload_id, row_no)) FILTER (WHERE t_depth IS NOT NULL) AS n_depth,
    arg_max(t_well_creation_date, (received_at, upload_id, row_no)) FILTER (WHERE t_well_creation_date IS NOT NULL) AS n_well_creation_date,
    arg_max(t_realtime_frequency, (received_at, upload_id, row_no)) FILTER (WHERE t_realtime_frequency IS NOT NULL) AS n_realtime_frequency,
    arg_max(t_status, (received_at, upload_id, row_no)) FILTER (WHERE t_status IS NOT NULL) AS n_status,
    arg_max(t_lat, (received_at, upload_id, row_no)) FILTER (WHERE t_lat IS NOT NULL) AS n_lat,
    arg_max(t_lon, (received_at, upload_id, row_no)) FILTER (WHERE t_lon IS NOT NULL) AS n_lon
  FROM pt WHERE upload_id IN (SELECT upload_id FROM files)
  GROUP BY tcode, wname
)
SELECT coalesce(p.n_id, w.id) AS id,
       w.tenant,
       w.wellname,
       coalesce(p.n_uwi, w.uwi) AS uwi,
       coalesce(p.n_entityid, w.entityid) AS entityid,
       coalesce(p.n_field, w.field) AS field,
       coalesce(p.n_apinum, w.apinum) AS apinum,
       coalesce(p.n_depth, w.depth) AS depth,
       coalesce(p.n_well_creation_date, w.well_creation_date) AS well_creation_date,
       coalesce(p.n_realtime_frequency, w.realtime_frequency) AS realtime_frequency,
       coalesce(p.n_status, w.status) AS status,
       coalesce(p.n_lat, w.lat) AS lat,
       coalesce(p.n_lon, w.lon) AS lon
FROM wellheader w LEFT JOIN p ON p.tcode = w.tenant AND p.wname = w.wellname
