-- Each event with its cost, and its department's event count and total cost, in millionths.
select *, (cost_usd::decimal(38, 6) * 1000000)::hugeint as micros,
       count(*) over same as n, (sum(cost_usd) over same * 1000000)::hugeint as total
from audit_events
window same as (partition by department_id)
