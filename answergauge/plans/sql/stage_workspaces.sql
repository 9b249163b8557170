select
    workspace_id,
    upper(trim(w.country, ' ' || chr(160))) as country_raw,
    if(country_raw <> '', country_raw, 'UNKNOWN') as country,
    lower(trim(w.plan, ' ' || chr(160))) as plan,
    lower(trim(w.firm_size_bucket, ' ' || chr(160))) as firm_size_bucket,
    signup_date
from raw_workspaces w
