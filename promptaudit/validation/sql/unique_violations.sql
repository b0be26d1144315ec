select cell['department_name'] as department_name, count(*) as record_count,
       count(distinct key_value) as distinct_ids, min(line_id) as first_line_id
from ${export_lines}
where cell['department_name'] is not null and (fault is null or fault = 'bad_cell')
group by 1
having count(*) > 1
