with keyed as (
    select line_id, target_table, key_value,
           nullif(count(key_value) over (partition by target_table, key_value), 0) as copies
    from ${export_lines}
    where fault is null or fault = 'bad_cell'
)
select line_id, target_table, if(key_value is null, 'missing', 'repeated') as problem,
       key_value, copies
from keyed
where key_value is null or copies > 1
