select
    count(*) filter (is_before_user_created_at) as events_before_user_created_at,
    count(*) filter (is_before_workspace_signup) as events_before_workspace_signup,
    (select count(*) from {warn_temporal}) as events_with_temporal_warning,
    min(created_at) as first_event_at,
    max(created_at) as last_event_at
from {enrich_events}
