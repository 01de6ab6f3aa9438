SELECT ask_id, hit_count, context, {{prompt: context}} AS prompt FROM ({{logged_contexts}})
