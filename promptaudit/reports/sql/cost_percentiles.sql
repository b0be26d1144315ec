select department_id, n as cleared_events, costs[(50 * n + 99) // 100] as p50_cost,
       costs[(90 * n + 99) // 100] as p90_cost, costs[(99 * n + 99) // 100] as p99_cost,
       costs[n] as max_cost
from (
    select department_id, count(*) as n, list(cost_usd order by cost_usd) as costs
    from audit_events where routing_decision = 'CLEARED' group by all
)
