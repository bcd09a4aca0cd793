-- Policy-measure catalogue with exact repeats removed.
SELECT DISTINCT * FROM policy_measures
