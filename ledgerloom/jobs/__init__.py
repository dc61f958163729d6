"""Jobs that evaluate a batch of requests or events and commit the table changes with their audit records."""
