-- last_updated, the time of the run, is left out.
{{daily_fact}}
