"""Pipeline jobs: their inputs, write order, and the guarantees that make them safe to interrupt and rerun."""
