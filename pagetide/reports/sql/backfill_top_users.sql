WITH windowed AS {{windowed_pages}}
SELECT * FROM {{ranked_users}}
