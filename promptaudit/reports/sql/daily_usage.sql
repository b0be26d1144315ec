select event_timestamp::date as event_date, count(*) as total_requests,
       sum(prompt_tokens + response_tokens)::bigint as total_tokens,
       round(sum(cost_usd), 2)::double as total_cost
from audit_events
group by all
