"""Order change records: field parsing, and reconciliation and merging with the order export."""
