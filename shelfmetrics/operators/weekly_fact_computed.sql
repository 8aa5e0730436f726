-- The weekly fact computed directly from the tables (same rows as the published fact).
SELECT * FROM @weekly_inventory_fact@ AS f
