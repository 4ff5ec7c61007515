"""Table maintenance across loads: merges, history tracking, repairs and restatements."""
