with marked as (
    select *, department_id is distinct from lag(department_id) over w as opens
    from audit_events
    window w as (partition by user_id order by event_timestamp, event_id)
), numbered as (
    select *, count(*) filter (opens) over (
        partition by user_id order by event_timestamp, event_id) as period_no
    from marked
)
select user_id, period_no, department_id, min(event_timestamp) as valid_from,
       lead(min(event_timestamp)) over (partition by user_id order by period_no) as valid_to,
       count(*) as event_count
from numbered
group by user_id, period_no, department_id
