select
    (select count(*) from {warn_orphan_feedback}) as orphan_feedback_after_dedup,
    (select count(*) from {warn_missing_workspace} where record_type = 'user') as users_with_missing_workspace,
    count(*) filter (is_missing_workspace) as events_with_missing_workspace,
    count(*) filter (feedback_record_count > 1) as events_with_multiple_feedback,
    count(*) filter (is_deleted_user) as events_from_deleted_users
from {enrich_events}
