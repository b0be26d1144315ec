with typed as (
    select *, count(*) over (partition by pii_type) as events
    from (select distinct event_id, pii_type from pii_events)
)
select a.pii_type as type_a, b.pii_type as type_b, count(*) as events_both,
       a.events as events_a, b.events as events_b,
       count(*) / (a.events + b.events - count(*)) as overlap
from typed a join typed b on a.event_id = b.event_id and a.pii_type < b.pii_type
group by 1, 2, 4, 5
