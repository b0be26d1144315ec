select window_start, window_start + 7 as window_end, username, department_name,
       count(*) as blocked_count
from (
    select *, event_timestamp::date - unnest([0, 1, 2, 3, 4, 5, 6]) as window_start
    from ${named_events} where routing_decision = 'BLOCKED'
)
group by all
having count(*) > 3
