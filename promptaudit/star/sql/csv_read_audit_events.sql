with sound as materialized (
    select * from ${export_lines} where target_table = 'audit_events' and fault is null
)
select line_id, cell['event_id']::bigint as event_id,
       cell['event_timestamp']::timestamp as event_timestamp,
       cell['user_id']::bigint as user_id, cell['department_id']::bigint as department_id,
       cell['pii_detected']::int as pii_detected, cell['routing_decision'] as routing_decision,
       cell['prompt_tokens']::bigint as prompt_tokens,
       cell['response_tokens']::bigint as response_tokens,
       cell['cost_usd']::decimal(18, 6) as cost_usd
from sound
