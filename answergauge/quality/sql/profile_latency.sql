select
    count(*) filter (response_latency_ms = 900000) as valid_900_second_events,
    median(response_latency_ms) filter (is_cached) as cached_median_ms,
    median(response_latency_ms) filter (not is_cached) as non_cached_median_ms
from {stage_events}
