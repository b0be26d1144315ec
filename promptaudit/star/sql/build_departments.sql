select row_number() over (order by department_name) as department_id, department_name,
       'CC' || (1000 + department_id) as cost_center
from (select distinct department_name from ${usable_log})
