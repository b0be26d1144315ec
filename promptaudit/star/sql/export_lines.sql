-- One row per data line of the exports: its cells by column name, its key and its first fault.
select line_id, target_table, map(list(column_name), list(cell_text)) as cell,
       any_value(try_cast(cell_text as bigint)) filter (valid and column_name = case target_table
           when 'departments' then 'department_id' when 'users' then 'user_id'
           when 'audit_events' then 'event_id' else 'pii_event_id' end) as key_value,
       coalesce(any_value(fault), if(bool_and(valid), null, 'bad_cell')) as fault
from ${export_cells}
group by line_id, target_table
