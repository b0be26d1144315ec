select line_id, target_table, column_name, if(cell_text is null, 'empty', 'invalid') as problem,
       cell_text
from ${export_cells}
where fault is null and not valid
