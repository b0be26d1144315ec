select event_id, user_id, department_id, prompt_tokens, response_tokens, cost_usd
from audit_events
where routing_decision = 'BLOCKED' and (prompt_tokens > 0 or response_tokens > 0 or cost_usd > 0)
