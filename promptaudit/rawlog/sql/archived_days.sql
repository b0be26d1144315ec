select coalesce(strftime(log_time, '%Y-%m-%d'), 'unreadable') as log_day,
       count(*) as row_count, min(id) as min_id, max(id) as max_id,
       coalesce(sum(length(original_input)), 0)::bigint as prompt_chars
from ${parsed_log}
group by all
