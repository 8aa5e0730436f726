-- Stores as read back from their typed CSV snapshot: every row and value unchanged.
SELECT * FROM stores
