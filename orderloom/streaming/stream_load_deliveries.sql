SELECT * FROM stream_migrate_orders
