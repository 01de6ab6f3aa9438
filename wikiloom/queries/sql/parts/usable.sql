coalesce(
    len(_INPUT_) = 64
    AND len(list_filter(_INPUT_, lambda x: isfinite(x))) = 64
    AND len(list_filter(_INPUT_, lambda x: x <> 0)) > 0,
    false
)
