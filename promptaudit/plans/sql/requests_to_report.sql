select log_timestamp[1:10]::date as event_date, department as department_name,
       count(*) as total_requests, count(*) filter (log_action = 'BLOCKED') as blocked_count,
       count(distinct user_id) as active_users, sum(pii_count)::bigint as pii_findings,
       sum(total_tokens)::bigint as total_tokens, sum(cost_usd)::double as total_cost
from ${request_intake}
where log_timestamp is not null and user_id is not null and department is not null
group by 1, 2
