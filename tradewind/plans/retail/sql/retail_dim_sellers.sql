-- The sellers of the undamaged files.
SELECT f[1] AS seller_id, f[2]::INTEGER AS seller_zip_code_prefix, f[3] AS seller_city, f[4] AS seller_state
FROM {{undamaged_records}} WHERE file_kind = 'sellers'
