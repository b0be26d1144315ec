-- The events whose user and own department both exist, with their attributes.
select e.*, username, user_role, department_name
from audit_events e
join users u on u.user_id = e.user_id
join departments d on d.department_id = e.department_id
