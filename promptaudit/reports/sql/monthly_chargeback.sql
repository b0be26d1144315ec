with statements as (
    select strftime(event_timestamp, '%Y-%m') as month,
           coalesce(cost_center, 'UNASSIGNED') as cost_center, count(*) as total_events,
           sum(prompt_tokens)::bigint as prompt_tokens,
           sum(response_tokens)::bigint as response_tokens, sum(cost_usd) as spent
    from audit_events left join departments using (department_id)
    group by 1, 2
)
select * exclude spent, spent::double as total_cost,
       spent::double / nullif(sum(spent) over (partition by month), 0) as share_of_month
from statements
