-- The usable log rows under the star's column names.
select id as event_id, log_time as event_timestamp, user_id as username,
       department as department_name, (pii_count > 0)::int as pii_detected,
       log_action as routing_decision, coalesce(input_tokens, 0) as prompt_tokens,
       coalesce(output_tokens, 0) as response_tokens, coalesce(cost_usd, 0) as cost_usd, pieces
from ${parsed_log}
where usable
