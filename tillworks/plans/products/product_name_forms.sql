-- DuckDB maps case one character to one. The sharp s, which becomes two, is spelled out here.
SELECT product_id,
       ltrim(product_name, ' ') AS left_trimmed,
       rtrim(product_name, ' ') AS right_trimmed,
       trim(product_name, ' ') AS trimmed,
       lower(trimmed) AS lower_name,
       upper(replace(trimmed, 'ß', 'ss')) AS upper_name,
       array_to_string([if(word[1] = 'ß', 'Ss', upper(word[1])) || word[2:] FOR word IN string_split(lower_name, ' ')],
                       ' ') AS capitalized,
       array_to_string(list_reverse(string_split(trimmed, '')), '') AS reversed_name,
       hex(trimmed) AS hex_name,
       regexp_replace(regexp_replace(lower_name, '[ /]', '-', 'g'), '[,''"]', '', 'g') AS slug
FROM products
