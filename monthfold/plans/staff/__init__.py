"""Staff jobs: maintain and audit the employee table from its change feed."""
