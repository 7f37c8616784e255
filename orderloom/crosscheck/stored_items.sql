-- The items with empty strings as null.
SELECT * REPLACE (nullif(item_description, '') AS item_description) FROM po_items
