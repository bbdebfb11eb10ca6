-- dbesp after applying every ESP upload in arrival order: files that pass admission,
-- routing, the template row and the ESP rule suite replace, per tenant, the rows of every
-- well they name and append all their data rows. Written independently of the Spark plan.
WITH
u AS (
  SELECT upload_id, received_at, replace(upper(tenant), ' ', '_') AS tcode,
         list_transform(headers, lambda h: regexp_replace(h, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS keys, (size_bytes <= 52428800 AND file_name IS NOT NULL AND regexp_replace(file_name, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' AND ends_with(lower(file_name), '.xlsx') AND coalesce(starts_with(hex(signature), '504B0304'), false)) AS admitted
  FROM uploads WHERE load_kind = 'esp'
),
c AS (
  SELECT c.*, u.tcode, u.keys, u.received_at,
         coalesce(upper(regexp_replace(c.well, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'COPIAFORMATO', false) AS marker
  FROM config_rows c JOIN u USING (upload_id) WHERE c.sheet = 'ESP'
),
n AS (
  SELECT upload_id, row_no, tcode, received_at, marker, well, keys,
         CASE WHEN list_contains(keys, 'time_stamp') THEN time_stamp END AS ts_cell,
         CASE WHEN list_contains(keys, 'running') THEN running
              WHEN list_contains(keys, 'INSTALL DATE') THEN install_date END AS run_cell,
         CASE WHEN list_contains(keys, 'pump_model') THEN pump_model END AS pump_model,
         CASE WHEN list_contains(keys, 'pump2') THEN pump2 END AS pump2,
         CASE WHEN NOT list_contains(keys, 'x5') THEN NULL WHEN list_contains(date_cells, 'x5') THEN (epoch(try_cast(x5 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x5, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x5, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x5,
         CASE WHEN NOT list_contains(keys, 'x4') THEN NULL WHEN list_contains(date_cells, 'x4') THEN (epoch(try_cast(x4 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x4, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x4, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x4,
         CASE WHEN NOT list_contains(keys, 'x3') THEN NULL WHEN list_contains(date_cells, 'x3') THEN (epoch(try_cast(x3 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x3, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x3, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x3,
         CASE WHEN NOT list_contains(keys, 'x2') THEN NULL WHEN list_contains(date_cells, 'x2') THEN (epoch(try_cast(x2 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x2, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x2, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x2,
         CASE WHEN NOT list_contains(keys, 'x1') THEN NULL WHEN list_contains(date_cells, 'x1') THEN (epoch(try_cast(x1 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x1, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x1, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x1,
         CASE WHEN NOT list_contains(keys, 'x0') THEN NULL WHEN list_contains(date_cells, 'x0') THEN (epoch(try_cast(x0 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x0, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x0, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x0,
         CASE WHEN NOT list_contains(keys, 'x51') THEN NULL WHEN list_contains(date_cells, 'x51') THEN (epoch(try_cast(x51 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x51, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x51, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x51,
         CASE WHEN NOT list_contains(keys, 'x41') THEN NULL WHEN list_contains(date_cells, 'x41') THEN (epoch(try_cast(x41 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x41, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x41, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x41,
         CASE WHEN NOT list_contains(keys, 'x31') THEN NULL WHEN list_contains(date_cells, 'x31') THEN (epoch(try_cast(x31 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x31, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x31, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x31,
         CASE WHEN NOT list_contains(keys, 'x21') THEN NULL WHEN list_contains(date_cells, 'x21') THEN (epoch(try_cast(x21 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x21, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x21, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x21,
         CASE WHEN NOT list_contains(keys, 'x11') THEN NULL WHEN list_contains(date_cells, 'x11') THEN (epoch(try_cast(x11 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x11, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x11, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x11,
         CASE WHEN NOT list_contains(keys, 'x01') THEN NULL WHEN list_contains(date_cells, 'x01') THEN (epoch(try_cast(x01 AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x01, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x01, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x01,
         CASE WHEN NOT list_contains(keys, 'x52x') THEN NULL WHEN list_contains(date_cells, 'x52x') THEN (epoch(try_cast(x52x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x52x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x52x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x52x,
         CASE WHEN NOT list_contains(keys, 'x42x') THEN NULL WHEN list_contains(date_cells, 'x42x') THEN (epoch(try_cast(x42x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x42x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x42x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x42x,
         CASE WHEN NOT list_contains(keys, 'x32x') THEN NULL WHEN list_contains(date_cells, 'x32x') THEN (epoch(try_cast(x32x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x32x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x32x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x32x,
         CASE WHEN NOT list_contains(keys, 'x22x') THEN NULL WHEN list_contains(date_cells, 'x22x') THEN (epoch(try_cast(x22x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x22x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x22x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x22x,
         CASE WHEN NOT list_contains(keys, 'x12x') THEN NULL WHEN list_contains(date_cells, 'x12x') THEN (epoch(try_cast(x12x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x12x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x12x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x12x,
         CASE WHEN NOT list_contains(keys, 'x02x') THEN NULL WHEN list_contains(date_cells, 'x02x') THEN (epoch(try_cast(x02x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x02x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x02x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x02x,
         CASE WHEN NOT list_contains(keys, 'x53x') THEN NULL WHEN list_contains(date_cells, 'x53x') THEN (epoch(try_cast(x53x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x53x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x53x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x53x,
         CASE WHEN NOT list_contains(keys, 'x43x') THEN NULL WHEN list_contains(date_cells, 'x43x') THEN (epoch(try_cast(x43x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x43x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x43x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x43x,
         CASE WHEN NOT list_contains(keys, 'x33x') THEN NULL WHEN list_contains(date_cells, 'x33x') THEN (epoch(try_cast(x33x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x33x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x33x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x33x,
         CASE WHEN NOT list_contains(keys, 'x23x') THEN NULL WHEN list_contains(date_cells, 'x23x') THEN (epoch(try_cast(x23x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x23x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x23x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x23x,
         CASE WHEN NOT list_contains(keys, 'x13x') THEN NULL WHEN list_contains(date_cells, 'x13x') THEN (epoch(try_cast(x13x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x13x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x13x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x13x,
         CASE WHEN NOT list_contains(keys, 'x03x') THEN NULL WHEN list_contains(date_cells, 'x03x') THEN (epoch(try_cast(x03x AS TIMESTAMP)) - epoch(TIMESTAMP '1899-12-30 00:00:00')) / 86400.0 WHEN regexp_full_match(replace(regexp_replace(x03x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(regexp_replace(x03x, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS x03x
  FROM c
),
first_keys AS (SELECT upload_id, arg_min(well, row_no) AS fk FROM c WHERE well IS NOT NULL GROUP BY upload_id),
files AS (
  SELECT u.upload_id FROM u
  WHERE u.admitted AND u.tcode IN (SELECT tenant FROM wellheader)
    AND list_contains(u.keys, 'well')
    AND coalesce((SELECT upper(regexp_replace(f.fk, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'COPIAFORMATO' FROM first_keys f WHERE f.upload_id = u.upload_id), false)
    AND EXISTS (SELECT 1 FROM n WHERE n.upload_id = u.upload_id AND NOT n.marker)
    AND list_contains(u.keys, 'time_stamp')
    AND NOT EXISTS (SELECT 1 FROM n WHERE n.upload_id = u.upload_id AND NOT n.marker AND n.ts_cell IS NULL)
    AND len(list_filter(['x5', 'x4', 'x3', 'x2', 'x1', 'x0', 'x51', 'x41', 'x31', 'x21', 'x11', 'x01'], lambda k: NOT list_contains(u.keys, k))) = 0
    AND NOT EXISTS (SELECT 1 FROM n WHERE n.upload_id = u.upload_id AND NOT n.marker
                    AND (n.x5 IS NULL OR n.x4 IS NULL OR n.x3 IS NULL OR n.x2 IS NULL OR n.x1 IS NULL OR n.x0 IS NULL OR n.x51 IS NULL OR n.x41 IS NULL OR n.x31 IS NULL OR n.x21 IS NULL OR n.x11 IS NULL OR n.x01 IS NULL))
    AND (NOT EXISTS (SELECT 1 FROM n WHERE n.upload_id = u.upload_id AND NOT n.marker AND n.pump2 IS NOT NULL)
         OR (len(list_filter(['x52x', 'x42x', 'x32x', 'x22x', 'x12x', 'x02x', 'x53x', 'x43x', 'x33x', 'x23x', 'x13x', 'x03x'], lambda k: NOT list_contains(u.keys, k))) = 0
             AND NOT EXISTS (SELECT 1 FROM n WHERE n.upload_id = u.upload_id AND NOT n.marker AND n.pump2 IS NOT NULL
                             AND (n.x52x IS NULL OR n.x42x IS NULL OR n.x32x IS NULL OR n.x22x IS NULL OR n.x12x IS NULL OR n.x02x IS NULL OR n.x53x IS NULL OR n.x43x IS NULL OR n.x33x IS NULL OR n.x23x IS NULL OR n.x13x IS NULL OR n.x03x IS NULL))))
),
data AS (SELECT * FROM n WHERE upload_id IN (SELECT upload_id FROM files) AND NOT marker),
latest AS (
  SELECT tcode, well, arg_max(upload_id, (received_at, upload_id)) AS last_upload
  FROM data WHERE well IS NOT NULL GROUP BY tcode, well
),
appended AS (
  SELECT d.tcode AS tenant, d.well, CASE WHEN regexp_full_match(regexp_replace(d.ts_cell, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN try_cast((SELECT CASE WHEN x.y1 <> '' THEN x.y1 || '-' || x.m1 || '-' || x.d1 ELSE x.y2 || '-' || lpad(x.m2, 2, '0') || '-' || lpad(x.d2, 2, '0') END || ' ' || coalesce(nullif(x.hh, ''), '00') || ':' || coalesce(nullif(x.mi, ''), '00') || ':' || coalesce(nullif(x.ss, ''), '00') || '.' || rpad(x.fr, 6, '0')[1:6] || CASE WHEN x.tz IN ('', 'Z') THEN '+00:00' ELSE x.tz END FROM (SELECT unnest([regexp_extract(regexp_replace(d.ts_cell, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['y1', 'm1', 'd1', 'm2', 'd2', 'y2', 'hh', 'mi', 'ss', 'fr', 'tz'])]) AS x)) AS TIMESTAMPTZ) END AS time_stamp, CASE WHEN regexp_full_match(regexp_replace(d.run_cell, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN try_cast((SELECT CASE WHEN x.y1 <> '' THEN x.y1 || '-' || x.m1 || '-' || x.d1 ELSE x.y2 || '-' || lpad(x.m2, 2, '0') || '-' || lpad(x.d2, 2, '0') END || ' ' || coalesce(nullif(x.hh, ''), '00') || ':' || coalesce(nullif(x.mi, ''), '00') || ':' || coalesce(nullif(x.ss, ''), '00') || '.' || rpad(x.fr, 6, '0')[1:6] || CASE WHEN x.tz IN ('', 'Z') THEN '+00:00' ELSE x.tz END FROM (SELECT unnest([regexp_extract(regexp_replace(d.run_cell, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['y1', 'm1', 'd1', 'm2', 'd2', 'y2', 'hh', 'mi', 'ss', 'fr', 'tz'])]) AS x)) AS TIMESTAMPTZ) END AS running,
         d.pump_model, d.pump2, d.x5, d.x4, d.x3, d.x2, d.x1, d.x0, d.x51, d.x41, d.x31, d.x21, d.x11, d.x01, d.x52x, d.x42x, d.x32x, d.x22x, d.x12x, d.x02x, d.x53x, d.x43x, d.x33x, d.x23x, d.x13x, d.x03x, 90 AS gassepef, 1 AS wearfactor1
  FROM data d LEFT JOIN latest l ON l.tcode = d.tcode AND l.well = d.well
  WHERE d.well IS NULL OR d.upload_id = l.last_upload
)
SELECT tenant, well, time_stamp, running, pump_model, pump2, x5, x4, x3, x2, x1, x0, x51, x41, x31, x21, x11, x01, x52x, x42x, x32x, x22x, x12x, x02x, x53x, x43x, x33x, x23x, x13x, x03x, gassepef, wearfactor1
FROM dbesp s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.tcode = s.tenant AND l.well = s.well)
UNION ALL
SELECT * FROM appended
