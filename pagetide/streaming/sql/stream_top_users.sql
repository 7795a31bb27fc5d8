WITH windowed AS {{pages_seen_by_windows}}
SELECT * FROM {{ranked_users}}
