-- One row per data line of the exports and column of its target table: the cell's text, whether
-- it is valid for the column's type, and the fault, if any, of the whole file or line.
with layout(target_table, column_name, kind) as (values
    ('departments', 'department_id', 'bigint'), ('departments', 'department_name', 'text'),
    ('departments', 'cost_center', 'text'),
    ('users', 'user_id', 'bigint'), ('users', 'username', 'text'),
    ('users', 'department_id', 'bigint'), ('users', 'user_role', 'text'),
    ('audit_events', 'event_id', 'bigint'), ('audit_events', 'event_timestamp', 'time'),
    ('audit_events', 'user_id', 'bigint'), ('audit_events', 'department_id', 'bigint'),
    ('audit_events', 'pii_detected', 'int'), ('audit_events', 'routing_decision', 'text'),
    ('audit_events', 'prompt_tokens', 'bigint'), ('audit_events', 'response_tokens', 'bigint'),
    ('audit_events', 'cost_usd', 'money'),
    ('pii_events', 'pii_event_id', 'bigint'), ('pii_events', 'event_id', 'bigint'),
    ('pii_events', 'pii_type', 'text'), ('pii_events', 'matched_text', 'text')
), split as (
    select *, case when regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') then
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda c: if(c[1] = '"', replace(c[2:-2], '""', '"'), c))
        end as cells
    from csv_lines
), headers as (
    select file_name, cells as header from split where line_no = 1
    qualify row_number() over (partition by file_name order by line_id) = 1
), placed as (
    select line_id, target_table, column_name, kind, cells, header,
           len(header) + 1 - list_position(list_reverse(header), column_name) as place
    from split join layout using (target_table) left join headers using (file_name)
    where line_no <> 1
)
select line_id, target_table, column_name, nullif(cells[place], '') as cell_text,
       coalesce(case kind
           when 'text' then cell_text is not null or column_name = 'matched_text'
           when 'bigint' then regexp_full_match(cell_text, '-?\d{1,18}')
           when 'int' then regexp_full_match(cell_text, '-?\d{1,9}')
           when 'money' then regexp_full_match(cell_text, '-?\d{1,11}(\.\d+)?')
           else regexp_full_match(cell_text,
                    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                and cell_text >= '0001' and try_cast(cell_text as timestamp) is not null
       end, false) as valid,
       case when bool_or(place is null) over (partition by line_id) then 'bad_file'
            when len(cells) is distinct from len(header) then 'malformed' end as fault
from placed
