select feedback_id, event_id from {latest_feedback} anti join raw_events using (event_id)
