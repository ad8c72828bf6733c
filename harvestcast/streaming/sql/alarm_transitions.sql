-- The changes of each market's alarm state.
-- uses: drift_alarm
SELECT market_id, period_start, previous_state, state, mean_value, retrain_signal
FROM drift_alarm
WHERE state <> previous_state
