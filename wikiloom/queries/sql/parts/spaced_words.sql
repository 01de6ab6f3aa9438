regexp_extract_all(_INPUT_, '[{{space}}]*[^{{space}}]+')
