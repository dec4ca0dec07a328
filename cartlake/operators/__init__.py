"""The shop's business logic, implemented as DataFrame transformations."""
