-- The returns the bar stream keeps current equal the batch returns.
{{daily_returns}}
