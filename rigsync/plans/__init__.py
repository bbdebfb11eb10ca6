"""End-to-end loads composed from the generic operators."""
