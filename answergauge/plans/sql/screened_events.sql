-- The snapshot and the deliveries that are not dated more than a day ahead of their arrival.
select * from raw_events
union all by name
select * exclude (delivery_id, ingested_at) from incoming_events
where created_at is null or created_at <= ingested_at + interval 24 hours
