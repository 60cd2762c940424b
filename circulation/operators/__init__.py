"""DataFrame-to-DataFrame operators: request handling and table changes."""
