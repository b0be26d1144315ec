select event_id, department_id, cost_usd,
       ((3 * prompt_tokens + 15 * response_tokens) * 0.000001)::decimal(18, 6) as expected_cost,
       (cost_usd - expected_cost)::decimal(18, 6) as difference
from audit_events
where cost_usd <> expected_cost
