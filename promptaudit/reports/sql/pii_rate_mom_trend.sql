with months as (
    select strftime(event_timestamp, '%Y-%m') as month, count(*) as total_events,
           sign(sum(pii_detected)) * ((20000 * abs(sum(pii_detected)) + count(*)) // (2 * count(*)))
               as hundredths
    from audit_events group by 1
)
select m.month, m.total_events, m.hundredths / 100 as pii_rate_pct,
       earlier.hundredths / 100 as prev_month_rate, (m.hundredths - earlier.hundredths) / 100 as delta
from months m asof left join months earlier on m.month > earlier.month
