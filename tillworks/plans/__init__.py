"""Multi-step batch jobs that read inputs and publish tables."""
