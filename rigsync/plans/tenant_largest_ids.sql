-- Each tenant's largest well id.
-- Written independently of the Spark plan; runs in DuckDB over the tables as views.
SELECT tenant, coalesce(max(id), 0) AS max_id FROM wellheader GROUP BY tenant
