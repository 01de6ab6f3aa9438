regexp_extract_all(lower(coalesce(_INPUT_, '')), '[\pL\pM\pN]+')
