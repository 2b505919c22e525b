"""DataFrame-based reports on topics, consumer groups, producers and pods."""
