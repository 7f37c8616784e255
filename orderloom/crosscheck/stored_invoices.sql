-- The invoices with empty strings as null.
SELECT invoice_id, order_id, invoice_date, invoice_amount,
       nullif(COLUMNS(* EXCLUDE (invoice_id, order_id, invoice_date, invoice_amount)), '')
FROM po_invoices
