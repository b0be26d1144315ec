with marked as (
    select *, coalesce(event_timestamp > lag(event_timestamp) over w + interval 10 minutes, true)
               as opens
    from audit_events where routing_decision = 'BLOCKED'
    window w as (partition by user_id order by event_timestamp, event_id)
), numbered as (
    select *, count(*) filter (opens) over (
        partition by user_id order by event_timestamp, event_id) as burst_no
    from marked
)
select user_id, min(event_timestamp) as started_at, max(event_timestamp) as ended_at,
       count(*) as blocked_count
from numbered
group by user_id, burst_no
having count(*) > 3
