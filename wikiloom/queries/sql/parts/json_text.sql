CASE WHEN json_type(_INPUT_) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN (_INPUT_) ->> '$' END
