"""Reading the shop's tables under their declared schemas, and writing results."""
