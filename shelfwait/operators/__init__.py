"""DataFrame transformations used by jobs: demand, supply, triage, title details and queues."""
