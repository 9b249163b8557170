select user_id, workspace_id, lower(trim(role, ' ' || chr(160))) as user_role, created_at, is_deleted
from raw_users
