-- Products as read back from their CSV snapshot: every row and value unchanged.
SELECT prod_key, prod_name, vol, wgt, brand_name, status_code, status_code_name,
       category_key, category_name, subcategory_key, subcategory_name
FROM products
