"""Reports on feed responses, incident history and weather archives. Each report takes and returns DataFrames."""
