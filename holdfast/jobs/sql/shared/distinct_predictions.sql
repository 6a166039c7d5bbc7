SELECT DISTINCT ON (prediction_id) *, date_trunc('week', logged_at AT TIME ZONE 'UTC')::DATE AS week_start FROM inference_log
