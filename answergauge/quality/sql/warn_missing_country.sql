select workspace_id from raw_workspaces where trim(coalesce(country, ''), ' ' || chr(160)) = ''
