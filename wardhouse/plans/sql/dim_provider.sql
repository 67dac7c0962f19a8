SELECT provider_id, effective_start_date, provider_name, credential, effective_end_date, is_current
FROM versions
WHERE source_table = 'providers'
