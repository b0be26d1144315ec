with worded as (
    select regexp_extract_all(original_input, '[^\pZ\t-\r\x1c-\x1f\x85]+') as words,
           coalesce(log_action = 'BLOCKED', false) as blocked
    from request_logs
), patterns as (
    select regexp_replace(lower(array_to_string(words[1:4], ' ')), '\p{Nd}+', '#', 'g') as pattern,
           count(*) as total_requests, count(*) filter (blocked) as blocked_count,
           sum(count(*)) over () as all_total, sum(count(*) filter (blocked)) over () as all_blocked
    from worded where len(words) > 0 group by 1
)
select pattern, total_requests, blocked_count, blocked_count / total_requests as block_rate,
       block_rate / (all_blocked / all_total) as lift
from patterns
where total_requests >= 10 and blocked_count * all_total > all_blocked * total_requests
