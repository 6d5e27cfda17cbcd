-- Incrementally maintained returns equal the full recomputation.
{{daily_returns}}
