SELECT ask_id, {{encoded: question}} AS embedding FROM (SELECT DISTINCT ask_id, question FROM ask_log)
