-- Each user's last delivered record, or else the snapshot's.
select * exclude (delivery_id, ingested_at)
from (select * from raw_users union all by name select * from incoming_users)
qualify row_number() over (partition by user_id order by ingested_at desc nulls last, delivery_id desc) = 1
