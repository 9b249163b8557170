select feedback_id, thumbs as thumbs_raw from {latest_feedback} where thumbs not in (-1, 1)
