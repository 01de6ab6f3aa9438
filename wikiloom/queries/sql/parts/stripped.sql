regexp_replace(_INPUT_, '^[{{space}}]+|[{{space}}]+$', '', 'g')
