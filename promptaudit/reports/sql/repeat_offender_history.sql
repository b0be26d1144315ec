with weeks as (
    select user_id, event_timestamp, count(*) over (
        partition by user_id order by event_timestamp
        range between interval 168 hours preceding and current row) as week_count
    from audit_events where routing_decision = 'BLOCKED'
)
select user_id, count(*) as flagged_events, min(event_timestamp) as first_flagged_at,
       max(event_timestamp) as last_flagged_at, max(week_count) as peak_count,
       first(event_timestamp order by week_count desc, event_timestamp) as peak_at
from weeks
where week_count > 3
group by all
