select * from raw_events
union all by name
select * exclude (delivery_id, ingested_at) from incoming_events
