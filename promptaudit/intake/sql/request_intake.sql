with first_reply as (
    select * from model_replies
    qualify row_number() over (partition by request_id order by reply_id) = 1
), settled as (
    select q.*, len(labels) > 0 as blocked,
           if(blocked, 0, coalesce(a.input_tokens, 0)) as tokens_in,
           if(blocked, 0, coalesce(a.output_tokens, 0)) as tokens_out,
           if(blocked, null, nullif(a.ai_response, '')) as response
    from ${scanned_requests} q left join first_reply a using (request_id)
    where message is not null and (len(labels) > 0 or reply_id is not null)
)
select request_id as id, strftime(received_at, '%Y-%m-%d %H:%M:%S') as log_timestamp,
       user_id, department, use_case, message as original_input,
       if(blocked, array_to_string(labels, ', '), 'none') as pii_detected,
       len(labels) as pii_count, if(blocked, 'BLOCKED', 'CLEARED') as log_action,
       tokens_in as input_tokens, tokens_out as output_tokens,
       tokens_in + tokens_out as total_tokens,
       ((3 * tokens_in + 15 * tokens_out) * 0.000001)::decimal(18, 6) as cost_usd,
       coalesce(response, 'BLOCKED — not sent to AI') as ai_response
from settled
