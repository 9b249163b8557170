select 'risk_confidence' as facet, value, position::bigint as position, count(workspace_id) as workspace_count
from (values ('high', 1), ('medium', 2), ('low', 3)) tiers(value, position)
left join {workspace_health} on risk_confidence = value
group by value, tiers.position
union all
select 'plan', plan, row_number() over (order by plan), count(*)
from {workspace_health} where plan is not null group by plan
union all
select 'country', country, row_number() over (order by country), count(*)
from {workspace_health} group by country
