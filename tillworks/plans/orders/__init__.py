"""Order jobs: statuses, sorting, dates, customers, order items and sampling."""
