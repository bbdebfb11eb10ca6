-- Test and installation instants of every configuration row in UTC (running taken
-- from INSTALL DATE when the file lacks running); written independently of the Spark plan.
WITH
u AS (
  SELECT upload_id, list_transform(headers, lambda h: regexp_replace(h, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS keys FROM uploads
),
c AS (
  SELECT c.upload_id, c.row_no, c.time_stamp,
         CASE WHEN list_contains(u.keys, 'running') THEN c.running
              WHEN list_contains(u.keys, 'INSTALL DATE') THEN c.install_date END AS run_cell
  FROM config_rows c LEFT JOIN u USING (upload_id)
)
SELECT upload_id, row_no,
  CASE WHEN regexp_full_match(regexp_replace(time_stamp, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN try_cast(
    (SELECT CASE WHEN x.y1 <> '' THEN x.y1 || '-' || x.m1 || '-' || x.d1
                 ELSE x.y2 || '-' || lpad(x.m2, 2, '0') || '-' || lpad(x.d2, 2, '0') END
            || ' ' || coalesce(nullif(x.hh, ''), '00') || ':' || coalesce(nullif(x.mi, ''), '00')
            || ':' || coalesce(nullif(x.ss, ''), '00') || '.' || rpad(x.fr, 6, '0')[1:6]
            || CASE WHEN x.tz IN ('', 'Z') THEN '+00:00' ELSE x.tz END
     FROM (SELECT unnest([regexp_extract(regexp_replace(time_stamp, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['y1', 'm1', 'd1', 'm2', 'd2', 'y2', 'hh', 'mi', 'ss', 'fr', 'tz'])]) AS x))
    AS TIMESTAMPTZ) END AS time_stamp,
  CASE WHEN regexp_full_match(regexp_replace(run_cell, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN try_cast(
    (SELECT CASE WHEN x.y1 <> '' THEN x.y1 || '-' || x.m1 || '-' || x.d1
                 ELSE x.y2 || '-' || lpad(x.m2, 2, '0') || '-' || lpad(x.d2, 2, '0') END
            || ' ' || coalesce(nullif(x.hh, ''), '00') || ':' || coalesce(nullif(x.mi, ''), '00')
            || ':' || coalesce(nullif(x.ss, ''), '00') || '.' || rpad(x.fr, 6, '0')[1:6]
            || CASE WHEN x.tz IN ('', 'Z') THEN '+00:00' ELSE x.tz END
     FROM (SELECT unnest([regexp_extract(regexp_replace(run_cell, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['y1', 'm1', 'd1', 'm2', 'd2', 'y2', 'hh', 'mi', 'ss', 'fr', 'tz'])]) AS x))
    AS TIMESTAMPTZ) END AS running
FROM c
