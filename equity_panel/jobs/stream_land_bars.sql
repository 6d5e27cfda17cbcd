-- The clean price table the bar stream keeps current equals the batch landing.
{{land_bars}}
