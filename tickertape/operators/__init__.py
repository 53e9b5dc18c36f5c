"""DataFrame operators: staging, metrics, marts, checks, reports and analytics."""
