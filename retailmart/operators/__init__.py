"""DataFrame-to-DataFrame operators: cleaning, profiling, checks, star schema, KPIs and analytics."""
