WITH authorship AS (
    SELECT domain, user_id, count(*) OVER (PARTITION BY domain) AS authors
    FROM {{latest_writes}}
    WHERE domain IS NOT NULL AND user_id <> 0 AND is_bot IS NOT TRUE
    GROUP BY domain, user_id
)
SELECT a.domain AS domain_a, b.domain AS domain_b, a.authors AS authors_a, b.authors AS authors_b,
       count(*) AS shared_authors, count(*) / (a.authors + b.authors - count(*)) AS jaccard
FROM authorship a JOIN authorship b ON a.user_id = b.user_id AND a.domain < b.domain
GROUP BY 1, 2, 3, 4
