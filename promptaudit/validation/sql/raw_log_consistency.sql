with judged as (
    select id,
           pii_count <> len(pieces) as count_mismatch,
           pii_count is not null
               and log_action <> if(pii_count > 0, 'BLOCKED', 'CLEARED') as action_mismatch,
           total_tokens <> input_tokens + output_tokens as total_mismatch,
           log_action = 'BLOCKED'
               and ai_response not in ('', 'BLOCKED — not sent to AI') as blocked_with_response,
           log_action = 'CLEARED' and coalesce(ai_response, '')
               in ('', 'BLOCKED — not sent to AI') as cleared_without_response
    from ${parsed_log}
)
select id, rule_name
from (unpivot judged on columns(* exclude id) into name rule_name value broken)
where broken
