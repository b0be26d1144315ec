with marked as (
    select *, coalesce(event_timestamp > lag(event_timestamp) over w + interval 30 minutes, true)
               as opens
    from audit_events
    window w as (partition by user_id order by event_timestamp, event_id)
), numbered as (
    select *, count(*) filter (opens) over (
        partition by user_id order by event_timestamp, event_id) as session_no
    from marked
)
select user_id, session_no, min(event_timestamp) as started_at, max(event_timestamp) as ended_at,
       count(*) as total_events, count(*) filter (routing_decision = 'BLOCKED') as blocked_count,
       sum(cost_usd)::double as total_cost
from numbered
group by all
