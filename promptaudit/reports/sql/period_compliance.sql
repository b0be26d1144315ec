with dated as (
    select *, max(event_timestamp::date) over () - 6 as period_start,
           event_timestamp::date >= period_start as is_current,
           routing_decision = 'BLOCKED' as blocked
    from audit_events
    qualify event_timestamp::date >= period_start - 7
), counted as (
    select *, count(*) filter (blocked and is_current)
              over (partition by department_id, user_id) as user_blocks
    from dated
)
select period_start, department_id, department_name,
       count(*) filter (is_current) as total_events,
       count(*) filter (is_current and blocked) as blocked_count,
       coalesce(sum(pii_detected) filter (is_current), 0)::bigint as pii_events,
       count(distinct user_id) filter (user_blocks > 3) as repeat_offenders,
       coalesce(sum(cost_usd) filter (is_current), 0)::double as total_cost,
       count(*) filter (not is_current) as prev_events,
       count(*) filter (not is_current and blocked) as prev_blocked,
       coalesce(sum(cost_usd) filter (not is_current), 0)::double as prev_cost
from counted left join departments using (department_id)
group by all
