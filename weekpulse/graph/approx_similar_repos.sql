SELECT repo_name AS repo_a, other_repo AS repo_b, n_shared, jaccard
FROM repo_overlaps
WHERE repo_name < other_repo AND smaller_size >= 5 AND jaccard >= 0.5
