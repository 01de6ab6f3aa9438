regexp_extract_all(coalesce(_INPUT_, ''), '[^{{space}}]+')
