"""Write and parse the service's JSON event logs, and rebuild state from them."""
