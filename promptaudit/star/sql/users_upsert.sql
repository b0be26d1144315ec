with latest as (
    select key_value as user_id, cell['username'] as username,
           try_cast(cell['department_id'] as bigint) as department_id, cell['user_role'] as user_role
    from ${export_lines}
    where target_table = 'users' and fault is null
      and try_cast(cell['department_id'] as bigint) in (select department_id from departments)
    qualify line_id = max(line_id) over (partition by key_value)
)
select n.*, case when o.user_id is null then 'inserted'
                 when (o.username, o.department_id, o.user_role)
                      <> (n.username, n.department_id, n.user_role) then 'updated'
                 else 'unchanged' end as merge_result
from latest n left join users o on o.user_id = n.user_id
union all
select *, 'unchanged' from users anti join latest using (user_id)
