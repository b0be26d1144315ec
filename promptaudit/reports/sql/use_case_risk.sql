select coalesce(nullif(lower(regexp_replace(
           use_case, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')), ''),
           'unspecified') as use_case,
       count(*) as total_requests, count(*) filter (log_action = 'BLOCKED') as blocked_count,
       ((20000 * blocked_count + total_requests) // (2 * total_requests)) / 100 as block_rate_pct,
       count(distinct user_id) as distinct_users, coalesce(sum(cost_usd), 0)::double as total_cost,
       count(*) filter (output_tokens >= 256) as capped_replies
from request_logs
group by 1
