-- DuckDB maps case one character to one. The sharp s, which becomes two, is spelled out here.
SELECT emp_id,
       array_to_string([if(run[1] = 'ß', 'Ss', upper(run[1])) || lower(run[2:])
                        FOR run IN regexp_extract_all(emp_name, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')], '') AS title_name,
       length(emp_name)::INTEGER AS name_length
FROM employees
