select department_name, username, event_id, round(e.cost_usd, 4)::double as cost_usd,
       sign(total) * ((abs(total) + 50 * n) // (100 * n)) / 10000 as dept_avg_cost,
       sign(micros * total) * ((200 * abs(micros) * n + abs(total)) // nullif(2 * abs(total), 0))
           / 100 as multiple_of_avg
from ${events_with_department_cost} e join ${named_events} using (event_id)
where micros * n > 2 * total
order by multiple_of_avg desc nulls last, department_name, username, event_id
limit 20
