select department_name, user_id, username, sum(cost_usd)::double as total_cost,
       rank() over (partition by department_id order by sum(cost_usd) desc) as spend_rank,
       total_cost / nullif(sum(sum(cost_usd)) over (partition by department_id), 0)
           as share_of_department
from ${named_events}
group by department_id, department_name, user_id, username
qualify spend_rank <= 3
