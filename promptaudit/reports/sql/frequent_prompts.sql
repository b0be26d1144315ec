select original_input, count(*) as request_count
from request_logs
where original_input is not null
group by all
having 1000 * count(*) >= (select count(original_input) from request_logs)
