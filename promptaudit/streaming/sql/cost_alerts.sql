select event_id, department_id, cost_usd, count(*) over earlier as prior_events,
       avg(cost_usd) over earlier as prior_avg_cost
from audit_events
window earlier as (
    partition by department_id order by event_id rows between unbounded preceding and 1 preceding)
qualify cost_usd * prior_events > 2 * sum(cost_usd) over earlier
