"""Order service business rules as jobs over its request log: validation, pricing, intake, status changes, listings."""
