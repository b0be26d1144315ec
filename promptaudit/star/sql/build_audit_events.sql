select event_id, event_timestamp,
       dense_rank() over (order by username) as user_id,
       dense_rank() over (order by department_name) as department_id,
       pii_detected, routing_decision, prompt_tokens, response_tokens, cost_usd
from ${usable_log}
