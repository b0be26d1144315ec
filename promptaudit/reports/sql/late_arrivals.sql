with arrivals as (
    select event_timestamp, epoch_us(max(event_timestamp) over (order by event_id))
                            - epoch_us(event_timestamp) as micros_late
    from audit_events
)
select event_timestamp::date as event_date, count(*) as total_events,
       count(*) filter (micros_late > 3600000000) as late_over_1h,
       count(*) filter (micros_late > 86400000000) as late_over_24h,
       max(micros_late) / 1000000 as max_lateness_seconds
from arrivals
group by all
