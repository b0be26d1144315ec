select u.department_id as home_department_id, e.department_id as event_department_id,
       count(*) as total_events, count(distinct user_id) as user_count,
       sum(cost_usd)::double as total_cost,
       min(event_timestamp) as first_seen, max(event_timestamp) as last_seen
from audit_events e join users u using (user_id)
where u.department_id <> e.department_id
group by all
