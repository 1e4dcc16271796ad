"""Job plans: round state for iterative jobs, keyed tables, ingestion, and the runnable jobs."""
