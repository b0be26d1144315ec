select first_id, user_id, max(id) as last_id, count(*) as copies,
       count(*) filter (log_action = 'BLOCKED') as blocked_copies,
       coalesce(sum(cost_usd) filter (id <> first_id), 0)::double as repeat_cost
from (
    select *, min(id) over (partition by user_id, original_input) as first_id
    from request_logs where user_id is not null and original_input is not null
)
group by all
having count(*) > 1
