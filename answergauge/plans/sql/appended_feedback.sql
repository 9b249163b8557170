select * from raw_feedback
union all by name
select * exclude (delivery_id, ingested_at) from incoming_feedback
