SELECT repo_name,
    (row_number() OVER (PARTITION BY repo_name ORDER BY jaccard DESC, other_repo))::INT AS rank,
    other_repo, n_shared, jaccard
FROM repo_overlaps
WHERE n_shared >= 3
QUALIFY rank <= 5
