select d.department_id, department_name, cost_center, count(event_id) as total_events,
       coalesce(sum(prompt_tokens + response_tokens), 0)::bigint as total_tokens,
       coalesce(sum(cost_usd), 0)::double as total_cost, avg(cost_usd) as avg_cost
from departments d left join audit_events e on e.department_id = d.department_id
group by all
