select q.request_id, if(reply_id is null, 'timed_out', 'answered') as status, reply_id,
       (epoch_us(replied_at) - epoch_us(received_at)) / 1000000 as latency_seconds,
       if(reply_id is null, null, (3 * coalesce(input_tokens, 0) + 15 * coalesce(output_tokens, 0))
           * 0.000001)::decimal(18, 6) as cost_usd
from prompt_requests q left join model_replies a
  on a.request_id = q.request_id
 and replied_at between received_at and received_at + interval 10 minutes
where received_at is not null
qualify row_number() over (partition by q.request_id order by reply_id) = 1
