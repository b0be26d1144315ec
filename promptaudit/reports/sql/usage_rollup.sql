select month, department_name, user_role, count(*) as total_events,
       count(*) filter (routing_decision = 'BLOCKED') as blocked_count,
       count(distinct user_id) as active_users,
       sum(prompt_tokens + response_tokens)::bigint as total_tokens,
       sum(cost_usd)::double as total_cost
from (select *, strftime(event_timestamp, '%Y-%m') as month from ${named_events})
group by cube (month, department_name, user_role)
having count(*) > 0
