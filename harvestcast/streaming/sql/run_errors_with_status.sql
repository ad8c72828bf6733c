-- The errors of every run, and whether there is one to publish.
-- uses: mape_by_run
SELECT *, if(overall_mape IS NULL, 'skipped', 'published') AS status
FROM mape_by_run
