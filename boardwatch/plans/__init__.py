"""Jobs and pipelines: whole runs from the landed tables to result tables."""
