"""Jobs over a folder of feed tables: checks, reports, summaries, loads and catalog work."""
