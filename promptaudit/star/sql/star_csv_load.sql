with lines as materialized ${export_lines},
firsts as materialized (
    select *, try_cast(cell['department_id'] as bigint) as department_id,
           try_cast(cell['user_id'] as bigint) as user_id,
           try_cast(cell['event_id'] as bigint) as event_id
    from lines where fault is null
    qualify line_id = min(line_id) over (partition by target_table, key_value)
        and (target_table <> 'departments'
             or line_id = min(line_id) over (partition by cell['department_name']))
), d as (
    select * from firsts where target_table = 'departments'
), u as (
    select * from firsts where target_table = 'users' and department_id in (select key_value from d)
), e as (
    select * from firsts where target_table = 'audit_events'
        and department_id in (select key_value from d) and user_id in (select key_value from u)
), p as (
    select * from firsts where target_table = 'pii_events' and event_id in (select key_value from e)
), loaded as (
    from d union all from u union all from e union all from p
)
select target_table,
       case when fault is not null then fault
            when line_id not in (select line_id from firsts) then 'duplicate'
            when line_id not in (select line_id from loaded) then 'orphan'
            else 'loaded' end as outcome,
       count(*) as line_count, min(line_id) as first_line_id
from lines
group by 1, 2
