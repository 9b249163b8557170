select * from raw_users
union all by name
select * exclude (delivery_id, ingested_at) from incoming_users
