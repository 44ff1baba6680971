"""DataFrame-to-DataFrame operators shared by batch jobs and stream micro-batches."""
