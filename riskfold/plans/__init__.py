"""End-to-end jobs for the credit-default workload, composed from the
generic operators."""
