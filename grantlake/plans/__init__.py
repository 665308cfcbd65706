"""Patent-specific plans: cleaners, the bridge, analytics, audits, reports
and jobs, each a composition of DataFrame operations."""
