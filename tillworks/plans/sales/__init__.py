"""Sales jobs: revenue, order item statistics, trends and product affinity."""
