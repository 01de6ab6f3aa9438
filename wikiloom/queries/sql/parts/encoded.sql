list_transform(
    [list_transform({{words: lower(_INPUT_)}}, lambda word: ('0x' || md5(word)[:8])::BIGINT)],
    lambda hashes: list_transform(range(64), lambda slot: coalesce(list_sum(
        list_transform(hashes, lambda h: CASE WHEN h % 64 = slot THEN 1 - 2 * (h // 64 % 2) END)
    ), 0)::FLOAT)
)[1]
