SELECT * FROM resolved_stats
