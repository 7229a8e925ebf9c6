"""Multi-step pipelines: ingestion, the warehouse build, incremental table updates and the nightly run."""
