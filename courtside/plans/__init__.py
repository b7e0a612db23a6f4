"""Jobs over league tables: load, leaders, predictions, profiling, records, ratings."""
