-- The dictionary with each title's rank under its name.
-- uses: anchor_dictionary
SELECT *,
    (row_number() OVER (PARTITION BY name_key ORDER BY n_uses DESC, title))::INT AS candidate_rank
FROM anchor_dictionary
