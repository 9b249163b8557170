select event_id, response_latency_ms as response_latency_ms_raw from {latest_events}
where response_latency_ms < 0
