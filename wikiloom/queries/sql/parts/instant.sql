CASE
    WHEN regexp_full_match(_INPUT_, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN try_cast(_INPUT_ AS TIMESTAMPTZ)
    WHEN regexp_full_match(_INPUT_, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
        THEN try_cast(_INPUT_ AS TIMESTAMP) AT TIME ZONE 'UTC'
END
