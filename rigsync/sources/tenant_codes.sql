-- Tenant code of every upload (upper case, spaces to underscores, no trimming) and
-- whether a well master exists for it, written independently of the Spark expression.
SELECT upload_id,
       replace(upper(tenant), ' ', '_') AS tenant_code,
       coalesce(replace(upper(tenant), ' ', '_') IN (SELECT tenant FROM wellheader WHERE tenant IS NOT NULL), false) AS routed
FROM uploads
