coalesce((_INPUT_)::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}'), false)
