with spenders as (
    select username, department_name, sum(cost_usd) as spent from ${named_events} group by all
), overall as (
    select (sum(spent) * 1000000)::hugeint as micros, count(*) as n from spenders
)
select username, department_name, round(spent, 4)::double as total_cost,
       1 + (select count(*) from spenders other where other.spent > s.spent) as spend_rank,
       (select sign(micros) * ((abs(micros) + 50 * n) // (100 * n)) / 10000 from overall)
           as avg_user_cost
from spenders s
order by spent desc, username, department_name
limit 20
