"""Column expressions for timestamps, text, routes, form validation and the wire format."""
