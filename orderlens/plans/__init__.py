"""The order-intelligence analyses and the jobs that run them over a dataset folder."""
