select department_name, count(*) as total_events,
       count(*) filter (routing_decision = 'BLOCKED') as blocked_count,
       ((20000 * blocked_count + total_events) // (2 * total_events)) / 100 as block_rate_pct
from audit_events join departments using (department_id)
group by department_name
order by blocked_count desc, department_name
limit 5
