select
    feedback_id, event_id, user_id,
    f.thumbs as thumbs_raw,
    if(f.thumbs in (-1, 1), f.thumbs, null) as thumbs,
    f.thumbs in (-1, 1) as is_valid_thumbs,
    nullif(lower(trim(f.reason_tag, ' ' || chr(160))), '') as reason_tag,
    free_text, created_at
from {latest_feedback} f
