with events as (
    select event_id, strftime(event_timestamp, '%Y-%m') as month from audit_events
), typed as (
    select month, upper(pii_type) as pii_type, count(distinct event_id) as n
    from pii_events join events using (event_id) group by 1, 2
), grid as (
    select month, total_events, unnest((select list(distinct pii_type) from typed)) as pii_type
    from (select month, count(*) as total_events from events group by all)
), rates as (
    select month, pii_type, total_events, coalesce(n, 0) as events_with_type,
           100 * events_with_type / total_events as rate_pct
    from grid left join typed using (month, pii_type)
)
select *, rate_pct - lag(rate_pct) over (partition by pii_type order by month) as delta from rates
