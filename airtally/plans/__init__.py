"""End-to-end batch jobs that chain operators, validate the result and write it to a destination."""
