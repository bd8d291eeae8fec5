SELECT product_id,
       string_split(image_url, '/') AS pieces,
       CASE WHEN image_url NOT LIKE '%://%' THEN ''
            ELSE string_split_regex(image_url[instr(image_url, '://') + 3:], '[/?]')[1] END AS host,
       instr(image_url, '?')::INTEGER AS query_position,
       CASE WHEN query_position = 0 THEN '' ELSE image_url[query_position + 1:] END AS query_text,
       CASE WHEN image_url[9:] NOT LIKE '%/%' THEN 0 ELSE instr(image_url[9:], '/') + 8 END::INTEGER
           AS path_position,
       string_split(string_split(image_url, '?')[1], '/')[-1] AS file_name,
       CASE WHEN file_name NOT LIKE '%.%' THEN '' ELSE string_split(file_name, '.')[-1] END AS extension
FROM products
