-- Every well test with its process: 'x' when a routed ESP or GAS LIFT row names its tenant
-- and well with an installation start before the test, up to the run time
-- (2025-01-15 00:00:00 UTC); written independently of the Spark plan, for DuckDB.
WITH
u AS (
  SELECT upload_id, load_kind, replace(upper(tenant), ' ', '_') AS tcode,
         list_transform(headers, lambda h: regexp_replace(h, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS keys
  FROM uploads WHERE load_kind IN ('esp', 'gl')
),
c AS (
  SELECT c.well, u.tcode,
         CASE WHEN list_contains(u.keys, 'running') THEN c.running
              WHEN list_contains(u.keys, 'INSTALL DATE') THEN c.install_date END AS cell
  FROM config_rows c JOIN u USING (upload_id)
  WHERE u.tcode IN (SELECT tenant FROM wellheader)
    AND ((u.load_kind = 'esp' AND c.sheet = 'ESP') OR (u.load_kind = 'gl' AND c.sheet = 'GAS LIFT'))
    AND c.well IS NOT NULL AND upper(regexp_replace(c.well, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> 'COPIAFORMATO'
),
s AS (SELECT tcode, well, regexp_replace(cell, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s FROM c),
parts AS (
  SELECT tcode, well, s, regexp_full_match(s, '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') AS ok,
         regexp_extract(s, '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['y1', 'm1', 'd1', 'm2', 'd2', 'y2', 'hh', 'mi', 'ss', 'fr', 'tz']) AS g
  FROM s
),
starts AS (
  SELECT tcode AS tenant, well,
         CASE WHEN ok THEN try_cast(CASE WHEN g.y1 <> '' THEN g.y1 || '-' || g.m1 || '-' || g.d1 ELSE g.y2 || '-' || lpad(g.m2, 2, '0') || '-' || lpad(g.d2, 2, '0') END || ' ' || coalesce(nullif(g.hh, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.ss, ''), '00') || '.' || rpad(g.fr, 6, '0')[1:6] || CASE WHEN g.tz IN ('', 'Z') THEN '+00:00' ELSE g.tz END AS TIMESTAMPTZ) END AS start
  FROM parts
)
SELECT t.test_id,
  CASE WHEN EXISTS (SELECT 1 FROM starts p WHERE p.tenant = t.tenant AND p.well = t.well
                    AND p.start < t.time_stamp AND t.time_stamp <= TIMESTAMPTZ '2025-01-15 00:00:00+00')
       THEN 'x' ELSE t.process END AS process
FROM welltest t
