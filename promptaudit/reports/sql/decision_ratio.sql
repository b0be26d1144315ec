-- Percentages are rounded half up in whole numbers.
select period, count(*) as total_events,
       count(*) filter (routing_decision = 'BLOCKED') as blocked_count,
       count(*) filter (routing_decision = 'CLEARED') as cleared_count,
       count(*) filter (routing_decision not in ('BLOCKED', 'CLEARED')) as other_count,
       ((20000 * blocked_count + total_events) // (2 * total_events)) / 100 as blocked_pct,
       ((20000 * cleared_count + total_events) // (2 * total_events)) / 100 as cleared_pct
from (select *, unnest([strftime(event_timestamp, '%Y-%m-%d'), 'ALL']) as period from audit_events)
group by period
