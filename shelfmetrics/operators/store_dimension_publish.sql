-- Store dimension: province columns renamed, size and franchise flag dropped.
SELECT store_key, store_num, store_desc, addr, city, region, cntry_cd, cntry_nm, postal_zip_cd,
       prov_state_desc AS prov_name, prov_state_cd AS prov_code, store_type_cd, store_type_desc,
       market_key, market_name, submarket_key, submarket_name, latitude, longitude
FROM stores
