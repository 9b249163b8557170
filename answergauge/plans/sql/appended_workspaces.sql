select * from raw_workspaces
union all by name
select * exclude (delivery_id, ingested_at) from incoming_workspaces
