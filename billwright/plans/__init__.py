"""Jobs that read stored inputs, apply operators and publish tables to a warehouse."""
