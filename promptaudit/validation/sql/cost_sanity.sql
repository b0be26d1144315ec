select event_id, routing_decision, prompt_tokens, response_tokens, cost_usd
from audit_events
where routing_decision = 'CLEARED' and cost_usd <= 0
