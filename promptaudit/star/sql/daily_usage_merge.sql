select event_timestamp::date as event_date, count(*) as total_requests,
       sum(prompt_tokens + response_tokens)::bigint as total_tokens,
       sum(cost_usd)::double as total_cost,
       case when bool_and(is_new) then 'inserted'
            when bool_or(is_new) then 'updated' else 'unchanged' end as merge_result
from (
    select *, false as is_new from audit_events
    union all by name
    select *, true as is_new from ${unloaded_log}
)
group by 1
