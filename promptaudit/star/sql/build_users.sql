select row_number() over (order by username) as user_id, username,
       arg_min(department_id, event_id) as department_id, 'Unknown' as user_role
from ${usable_log} join ${build_departments} using (department_name)
group by username
