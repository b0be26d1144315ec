-- Without the two keys, whose values depend on where the stream was cut.
select event_id, event_timestamp, username, department_name,
       first(department_name) over (partition by username order by event_id) as home_department,
       cost_usd, len(pieces) as finding_count
from ${usable_log}
