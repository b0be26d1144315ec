with days as (
    select department_id, event_timestamp::date as event_date, count(*) as total_events,
           count(*) filter (routing_decision = 'BLOCKED') as blocked_count
    from audit_events group by all
)
select d.department_id, d.event_date, d.total_events, d.blocked_count,
       d.blocked_count / d.total_events as block_rate,
       sum(past.blocked_count) / sum(past.total_events) as baseline_rate
from days d join days past
  on past.department_id = d.department_id and d.event_date - past.event_date between 1 and 28
group by 1, 2, 3, 4
having d.blocked_count > 3
   and d.blocked_count * sum(past.total_events) > 2 * sum(past.blocked_count) * d.total_events
