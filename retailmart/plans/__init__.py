"""Multi-step jobs: the batch curation job, the layered load, incremental and merge jobs."""
