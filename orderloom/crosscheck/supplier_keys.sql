-- The suppliers with their name, email and phone in comparable form.
SELECT supplier_id, supplier_name,
       nullif(regexp_replace(translate(supplier_name, capitals, lower(capitals)), '[^a-z0-9[:^ascii:]]', '', 'g'), '') AS name_key,
       CASE WHEN email LIKE '%@%' THEN translate(trim(email, ' '), capitals, lower(capitals)) END AS email_key,
       CASE WHEN length(digits) >= 7 AND trim(digits, '0') <> '' THEN digits END AS phone_key
FROM (
    SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals, regexp_replace(contact_number, '[^0-9]', '', 'g') AS digits
    FROM stored_suppliers
)
