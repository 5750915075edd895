SELECT * FROM {{judged_requests}} WHERE verdict = 'ok'
