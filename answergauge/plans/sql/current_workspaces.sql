-- Each workspace's last delivered record, or else the snapshot's.
select * exclude (delivery_id, ingested_at)
from (select * from raw_workspaces union all by name select * from incoming_workspaces)
qualify row_number() over (
    partition by workspace_id order by ingested_at desc nulls last, delivery_id desc
) = 1
