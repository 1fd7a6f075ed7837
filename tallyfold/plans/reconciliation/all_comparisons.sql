-- The rows of every rule, with null for the keys that a rule does not have.
-- uses: reconcile_age_totals, reconcile_age_classes, reconcile_age_bands_pinned
-- uses: reconcile_residents_pinned, reconcile_nationals_bound, reconcile_nationals_sums
-- uses: reconcile_households, reconcile_workers, reconcile_nation_prefectures
FROM reconcile_age_totals
UNION ALL BY NAME FROM reconcile_age_classes
UNION ALL BY NAME FROM reconcile_age_bands_pinned
UNION ALL BY NAME FROM reconcile_residents_pinned
UNION ALL BY NAME FROM reconcile_nationals_bound
UNION ALL BY NAME FROM reconcile_nationals_sums
UNION ALL BY NAME FROM reconcile_households
UNION ALL BY NAME FROM reconcile_workers
UNION ALL BY NAME FROM reconcile_nation_prefectures
