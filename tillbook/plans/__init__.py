"""Multi-step jobs that write to a warehouse: loads, inserts, merges and end-to-end builds."""
