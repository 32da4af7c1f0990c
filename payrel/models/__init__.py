"""Statistical models of when, where and why payments fail."""
