-- uses: current_observations
SELECT * FROM current_observations
