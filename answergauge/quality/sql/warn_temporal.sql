select event_id, columns('^is_before_') from {enrich_events}
where is_before_user_created_at or is_before_workspace_signup
