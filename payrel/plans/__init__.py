"""End-to-end batch jobs that read, transform and publish."""
