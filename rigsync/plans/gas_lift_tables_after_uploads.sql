-- dbgl and installrecordgl after applying every gas-lift upload in arrival order: applied
-- files replace, per tenant, the dbgl rows of every well they name and, when their valve
-- sheet is usable, the valve rows of every well name it lists. Written independently of
-- the Spark plan; runs in DuckDB.
WITH
u AS (
  SELECT upload_id, received_at, tenant AS typed_tenant, replace(upper(tenant), ' ', '_') AS tcode,
         list_transform(headers, lambda h: regexp_replace(h, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS keys, (size_bytes <= 52428800 AND file_name IS NOT NULL AND regexp_replace(file_name, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' AND ends_with(lower(file_name), '.xlsx') AND coalesce(starts_with(hex(signature), '504B0304'), false)) AS admitted,
         list_contains(sheets, 'VALVULAS') AS has_valves
  FROM uploads WHERE load_kind = 'gl'
),
c AS (
  SELECT c.*, u.tcode, u.keys, u.received_at, coalesce(upper(regexp_replace(c.well, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'COPIAFORMATO', false) AS marker
  FROM config_rows c JOIN u USING (upload_id) WHERE c.sheet = 'GAS LIFT'
),
v AS (
  SELECT r.*, u.tcode, u.typed_tenant, u.received_at, coalesce(upper(regexp_replace(r.wellname, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'COPIAFORMATO', false) AS marker
  FROM valve_rows r JOIN u USING (upload_id) WHERE u.has_valves
),
first_keys AS (SELECT upload_id, arg_min(well, row_no) AS fk FROM c WHERE well IS NOT NULL GROUP BY upload_id),
valve_first AS (SELECT upload_id, arg_min(wellname, row_no) AS fk FROM v WHERE wellname IS NOT NULL GROUP BY upload_id),
valve_status AS (
  SELECT u.upload_id,
    CASE WHEN NOT u.has_valves THEN 'missing'
         WHEN NOT EXISTS (SELECT 1 FROM v WHERE v.upload_id = u.upload_id) THEN 'empty'
         WHEN NOT coalesce((SELECT upper(regexp_replace(f.fk, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'COPIAFORMATO' FROM valve_first f WHERE f.upload_id = u.upload_id), false)
           THEN 'bad_template'
         WHEN NOT EXISTS (SELECT 1 FROM v WHERE v.upload_id = u.upload_id AND NOT v.marker) THEN 'empty'
         ELSE 'ok' END AS status
  FROM u
),
files AS (
  SELECT u.upload_id FROM u JOIN valve_status s USING (upload_id)
  WHERE u.admitted AND u.tcode IN (SELECT tenant FROM wellheader)
    AND list_contains(u.keys, 'well')
    AND coalesce((SELECT upper(regexp_replace(f.fk, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'COPIAFORMATO' FROM first_keys f WHERE f.upload_id = u.upload_id), false)
    AND EXISTS (SELECT 1 FROM c WHERE c.upload_id = u.upload_id AND NOT c.marker)
    AND s.status <> 'bad_template'
),
gl AS (
  SELECT tcode, well, upload_id, received_at,
         CASE WHEN regexp_full_match(regexp_replace(CASE WHEN list_contains(keys, 'time_stamp') THEN time_stamp END, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN try_cast((SELECT CASE WHEN x.y1 <> '' THEN x.y1 || '-' || x.m1 || '-' || x.d1 ELSE x.y2 || '-' || lpad(x.m2, 2, '0') || '-' || lpad(x.d2, 2, '0') END || ' ' || coalesce(nullif(x.hh, ''), '00') || ':' || coalesce(nullif(x.mi, ''), '00') || ':' || coalesce(nullif(x.ss, ''), '00') || '.' || rpad(x.fr, 6, '0')[1:6] || CASE WHEN x.tz IN ('', 'Z') THEN '+00:00' ELSE x.tz END FROM (SELECT unnest([regexp_extract(regexp_replace(CASE WHEN list_contains(keys, 'time_stamp') THEN time_stamp END, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['y1', 'm1', 'd1', 'm2', 'd2', 'y2', 'hh', 'mi', 'ss', 'fr', 'tz'])]) AS x)) AS TIMESTAMPTZ) END AS time_stamp,
         CASE WHEN regexp_full_match(regexp_replace(CASE WHEN list_contains(keys, 'running') THEN running WHEN list_contains(keys, 'INSTALL DATE') THEN install_date END, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN try_cast((SELECT CASE WHEN x.y1 <> '' THEN x.y1 || '-' || x.m1 || '-' || x.d1 ELSE x.y2 || '-' || lpad(x.m2, 2, '0') || '-' || lpad(x.d2, 2, '0') END || ' ' || coalesce(nullif(x.hh, ''), '00') || ':' || coalesce(nullif(x.mi, ''), '00') || ':' || coalesce(nullif(x.ss, ''), '00') || '.' || rpad(x.fr, 6, '0')[1:6] || CASE WHEN x.tz IN ('', 'Z') THEN '+00:00' ELSE x.tz END FROM (SELECT unnest([regexp_extract(regexp_replace(CASE WHEN list_contains(keys, 'running') THEN running WHEN list_contains(keys, 'INSTALL DATE') THEN install_date END, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['y1', 'm1', 'd1', 'm2', 'd2', 'y2', 'hh', 'mi', 'ss', 'fr', 'tz'])]) AS x)) AS TIMESTAMPTZ) END AS running,
         CASE WHEN NOT list_contains(keys, 'inj_gas_rate') THEN NULL WHEN list_contains(date_cells, 'inj_gas_rate') THEN (epoch(try_cast(inj_gas_rate AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 ELSE CASE WHEN regexp_full_match(replace(regexp_replace(inj_gas_rate, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(inj_gas_rate, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END END AS inj_gas_rate, CASE WHEN NOT list_contains(keys, 'inj_pressure') THEN NULL WHEN list_contains(date_cells, 'inj_pressure') THEN (epoch(try_cast(inj_pressure AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 ELSE CASE WHEN regexp_full_match(replace(regexp_replace(inj_pressure, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(inj_pressure, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END END AS inj_pressure,
         try_cast(round(CASE WHEN NOT list_contains(keys, 'valve_count') THEN NULL WHEN list_contains(date_cells, 'valve_count') THEN (epoch(try_cast(valve_count AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 ELSE CASE WHEN regexp_full_match(replace(regexp_replace(valve_count, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(valve_count, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END END) AS INTEGER) AS valve_count,
         CASE WHEN list_contains(keys, 'notes') THEN notes END AS notes
  FROM c WHERE upload_id IN (SELECT upload_id FROM files) AND NOT marker
),
gl_latest AS (SELECT tcode, well, arg_max(upload_id, (received_at, upload_id)) AS last_upload FROM gl WHERE well IS NOT NULL GROUP BY ALL),
valves AS (
  SELECT tcode, wellname, upload_id, received_at,
         try_cast(round(CASE WHEN regexp_full_match(replace(regexp_replace(valve_no, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(valve_no, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS valve_no,
         CASE WHEN regexp_full_match(replace(regexp_replace(depth_md, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(depth_md, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS depth_md, CASE WHEN regexp_full_match(replace(regexp_replace(port_size, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(port_size, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS port_size, CASE WHEN regexp_full_match(replace(regexp_replace(ptro, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(ptro, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS ptro,
         valve_type, typed_tenant AS company
  FROM v WHERE NOT marker AND upload_id IN (SELECT f.upload_id FROM files f JOIN valve_status s USING (upload_id) WHERE s.status = 'ok')
),
valve_latest AS (SELECT tcode, wellname, arg_max(upload_id, (received_at, upload_id)) AS last_upload FROM valves WHERE wellname IS NOT NULL GROUP BY ALL)
SELECT 'dbgl' AS "table", tenant, well, time_stamp, running, inj_gas_rate, inj_pressure, valve_count, notes,
       NULL::INTEGER AS valve_no, NULL::DOUBLE AS depth_md, NULL::DOUBLE AS port_size, NULL::DOUBLE AS ptro,
       NULL::VARCHAR AS valve_type, NULL::VARCHAR AS company
FROM dbgl s WHERE NOT EXISTS (SELECT 1 FROM gl_latest l WHERE l.tcode = s.tenant AND l.well = s.well)
UNION ALL
SELECT 'dbgl', g.tcode, g.well, g.time_stamp, g.running, g.inj_gas_rate, g.inj_pressure, g.valve_count, g.notes,
       NULL, NULL, NULL, NULL, NULL, NULL
FROM gl g LEFT JOIN gl_latest l ON l.tcode = g.tcode AND l.well = g.well
WHERE g.well IS NULL OR g.upload_id = l.last_upload
UNION ALL
SELECT 'installrecordgl', tenant, wellname, NULL, NULL, NULL, NULL, NULL, NULL,
       valve_no, depth_md, port_size, ptro, valve_type, company
FROM installrecordgl s WHERE NOT EXISTS (SELECT 1 FROM valve_latest l WHERE l.tcode = s.tenant AND l.wellname = s.wellname)
UNION ALL
SELECT 'installrecordgl', x.tcode, x.wellname, NULL, NULL, NULL, NULL, NULL, NULL,
       x.valve_no, x.depth_md, x.port_size, x.ptro, x.valve_type, x.company
FROM valves x LEFT JOIN valve_latest l ON l.tcode = x.tcode AND l.wellname = x.wellname
WHERE x.wellname IS NULL OR x.upload_id = l.last_upload
