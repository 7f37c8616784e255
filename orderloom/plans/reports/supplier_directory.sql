SELECT supplier_id,
       array_to_string(list_transform(
           regexp_extract_all(supplier_name, '[\pL\pN]+|[^\pL\pN]'),
           lambda run: if(regexp_matches(run, '[\pL\pN]'), upper(run[1]) || lower(run[2:]), run)
       ), '') AS display_name,
       coalesce(nullif(regexp_extract(contact_number, '\d{3}-\d{4}'), ''), 'N/A') AS contact_no_1,
       coalesce(nullif(regexp_extract(contact_number, '\d{4}-\d{4}'), ''), 'N/A') AS contact_no_2
FROM stored_suppliers
