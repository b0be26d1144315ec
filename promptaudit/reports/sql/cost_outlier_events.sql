select event_id, department_id, cost_usd, total / n / 1000000 as dept_avg_cost
from ${events_with_department_cost}
where micros * n > 2 * total
