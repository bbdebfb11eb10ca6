-- Admission of every received file, written independently of the Spark expression:
-- the first failing check among size, blank name, extension and zip signature.
SELECT upload_id, reason IS NULL AS admitted, reason
FROM (
  SELECT upload_id,
    CASE
      WHEN size_bytes > 52428800 THEN 'too_large'
      WHEN file_name IS NULL
        OR regexp_replace(file_name, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN 'no_file'
      WHEN NOT ends_with(lower(file_name), '.xlsx') THEN 'not_xlsx'
      WHEN NOT coalesce(starts_with(hex(signature), '504B0304'), false) THEN 'bad_signature'
    END AS reason
  FROM uploads
)
